"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal numbers. Beyond them, every long mixed string is a candidate: a window
slides over it and the Shannon entropy of the characters in the window is kept up to
date from the counts of the one that enters and the one that leaves. The limit depends
on the character class. Strings known to be harmless are on an allow-list.

Everything is built from SQL functions. Spark gives the matches of a pattern but not
their places, so places come from the lengths of the matches and of the text between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import whole_text

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE_CHARS = 6

# A candidate is a run of token characters holding a digit and a letter, or letters alone.
_TOKEN = "[A-Za-z0-9+/_=-]"
CANDIDATE = (
    rf"(?<!{_TOKEN})(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z]){_TOKEN}{{20,}}|[A-Za-z]{{20,}}(?!{_TOKEN}))"
)
WINDOW = 20
# Bits per character that the most random window must reach, by character class.
ENTROPY_LIMITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 3.9), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
# Harmless strings: UUIDs, digests of packages, paths and dated names, a key from manuals.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^sha(1|256|384|512)-"
    r"|^/?([A-Za-z_-]+/|[0-9]+/){2,}[A-Za-z_-]*$"
    r"|^[A-Za-z]+([_-][A-Za-z]+)*[_-]?[0-9]{1,8}$"
    r"|^wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY$"
)
# Parts of a string, between signs, that stand for a value are harmless by themselves.
ALLOWED_PART = r"(?i)[A-Za-z0-9]*?(example|placeholder|changeme|xxxx)[A-Za-z0-9]*+"
KINDS = ("assign", "access", "hex", "entropy")


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost non-overlapping match as struct(start, rank, kind, end, match).

    Offsets count code points from 0 and the end is exclusive.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    # Places: a running sum over gap and match lengths, one step per match.
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pieces = F.zip_with(matches, F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.when(text.rlike(pattern), F.aggregate(pieces, first, step, lambda s: s["spans"])).otherwise(first["spans"])


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), 0)


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of ``window`` characters.

    ``counts`` holds how often each distinct character occurs in the window. Each step
    changes two of them, and the sum of n log n by the difference they make, so the time
    is in proportion to the length.
    """
    weigh = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, x: Column) -> Column:
        came, left = x["came"], x["left"]
        n_in, n_out = F.get(state["counts"], came), F.get(state["counts"], left)
        moved = (
            F.when(left.isNull(), weigh(n_in + 1) - weigh(n_in))
            .when(left == came, 0.0)
            .otherwise(weigh(n_in + 1) - weigh(n_in) + weigh(n_out - 1) - weigh(n_out))
        )
        counts = F.transform(
            state["counts"],
            lambda n, k: n + F.when(k == came, 1).otherwise(0) - F.when(F.coalesce(k == left, F.lit(False)), 1).otherwise(0),
        )
        total = state["sum"] + moved
        entropy = F.when(x["full"], F.log2(F.lit(float(window))) - total / F.lit(float(window))).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["peak"], entropy).alias("peak"))

    def peak(chars: Column, distinct: Column) -> Column:
        place = lambda c: F.array_position(distinct, c).cast("int") - 1
        moves = F.transform(
            chars, lambda c, i: F.struct(place(c).alias("came"), place(F.get(chars, i - window)).alias("left"), (i >= window - 1).alias("full"))
        )
        start = F.struct(F.transform(distinct, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
        return F.aggregate(moves, start, step, lambda s: s["peak"])

    return let(F.split(candidate, "(?!^)(?!$)"), lambda chars: let(F.array_distinct(chars), lambda distinct: peak(chars, distinct)))


def looks_random(candidate: Column) -> Column:
    """Whether some window of the string reaches the entropy limit of its class."""
    limit = None
    for pattern, bits in ENTROPY_LIMITS:
        limit = F.when(candidate.rlike(pattern), bits) if limit is None else limit.when(candidate.rlike(pattern), bits)
    return peak_entropy(candidate) >= limit


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``known`` and ``random``: arrays of struct(start, rank, kind, end, match).

    ``known`` holds all assignments, access keys and hexadecimal numbers, each kind
    matched on its own, so one string may count for several. ``random`` holds the
    high-entropy strings that no known span covers and no allow-list entry excuses; a part
    like ``example`` excuses itself but not what it is joined to. Both are ordered by start,
    then kind. Null and empty texts have none, repeated rows are searched alike, and the time
    for a random string is in proportion to its length. Existing columns of these two names
    are replaced.
    """
    text = F.col("_text")
    long_enough = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_VALUE_CHARS
    known = F.array_sort(
        F.concat(
            F.filter(spans_of(text, ASSIGN, "assign"), long_enough), spans_of(text, ACCESS, "access"), spans_of(text, HEX, "hex")
        )
    )
    found = (
        docs.withColumn("_text", whole_text(text_column))
        .withColumn("known", known)
        .withColumn("_long", spans_of(text, CANDIDATE, "entropy"))
        .drop("_text")
    )
    covered = lambda s: F.exists("known", lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"]))
    rest = lambda s: F.regexp_replace(s["match"], ALLOWED_PART, "")
    odd = F.filter("_long", lambda s: ~covered(s) & ~s["match"].rlike(ALLOWED) & let(rest(s), looks_random))
    return found.withColumn("random", odd).drop("_long")


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
