"""Plain-Python restatements of the landing rules, used to check the Spark parsers.

They run on small tables in the test process only and follow the rules literally,
character by character, without regular expressions for the splitting itself.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

NULL_TOKENS = {
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
AFFILIATION = ["codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion"]
BEHAVIOUR = [
    "codigo_cliente", "tarjeta_beneficios", "tipo_cliente", "promedio_compras", "tipo_alimentacion",
    "tiempo_permanencia_min",
]
CUSTOMERS = ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"]


def read_lines(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_csv(text: str) -> list[str]:
    """Fields with quotes resolved; a quote only opens a field at its first character."""
    fields, i, n = [], 0, len(text)
    while True:
        end = text.find(",", i)
        end = n if end < 0 else end
        value = text[i:end]
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if closed:
                end = text.find(",", j)
                end = n if end < 0 else end
                value = "".join(buf) + text[j:end]
        fields.append(value)
        if end >= n:
            return fields
        i = end + 1


def token(v):
    return None if v in NULL_TOKENS else v


def affiliation(folder: str):
    rows, rejects = [], []
    for r in read_lines(folder, "affiliation_txt_lines"):
        text = strip_cr(r["line"])
        if text.strip(" \t") == "":
            continue
        fields = split_csv(text)
        if len(fields) > 4:
            rejects.append((r["file_name"], r["line_no"], r["line"], len(fields)))
            continue
        fields = fields + [None] * (4 - len(fields))
        rows.append(tuple(token(f) if f is not None else None for f in fields))
    return rows, rejects


def behaviour_headers(lines: list[dict]) -> dict:
    """Per delivery, number and text of its first line that is not blank."""
    headers = {}
    for r in lines:
        key, first = (r["file_name"], r["received_at"]), (r["line_no"], strip_cr(r["line"]))
        if first[1].strip(" \t"):
            headers[key] = min(headers.get(key, first), first)
    return headers


def behaviour(folder: str):
    lines = read_lines(folder, "behaviour_csv_lines")
    headers = behaviour_headers(lines)
    rows, rejects = [], []
    for r in lines:
        text = strip_cr(r["line"])
        key = (r["file_name"], r["received_at"])
        if text.strip(" \t") == "" or r["line_no"] == headers[key][0]:
            continue
        names = headers[key][1].split(",")
        fields = split_csv(text)
        if len(fields) > len(names):
            rejects.append((r["file_name"], r["line_no"], r["line"], len(fields)))
            continue
        out = []
        for col in BEHAVIOUR:
            pos = names.index(col) if col in names else -1
            out.append(token(fields[pos]) if 0 <= pos < len(fields) else None)
        rows.append(tuple(out))
    return rows, rejects


def strip_sql_comment(text: str) -> str:
    quoted = False
    for i, ch in enumerate(text):
        if ch == "'":
            quoted = not quoted
        elif not quoted and text.startswith("--", i):
            return text[:i]
    return text


_INSERT = re.compile(r"(?i)\bINSERT\s+INTO\s+clientes\b")
_VALUES = re.compile(r"(?i)\s+VALUES\s*\(")
_SEMI = re.compile(r"\s*;")


def _values(code: str, j: int):
    values, n = [], len(code)
    while True:
        while j < n and code[j].isspace():
            j += 1
        if j < n and code[j] == "'":
            k, buf = j + 1, []
            while True:
                if k >= n:
                    return None, j
                if code[k] == "'":
                    if k + 1 < n and code[k + 1] == "'":
                        buf.append("'")
                        k += 2
                        continue
                    break
                buf.append(code[k])
                k += 1
            values.append("".join(buf))
            j = k + 1
        else:
            k = j
            while k < n and not (code[k] in ",'()" or code[k].isspace()):
                k += 1
            if k == j:
                return None, j
            tok = code[j:k]
            values.append(None if tok.upper() == "NULL" else tok)
            j = k
        while j < n and code[j].isspace():
            j += 1
        if j < n and code[j] == ",":
            j += 1
            continue
        if j < n and code[j] == ")":
            return values, j + 1
        return None, j


def dump_line(code: str):
    rows, rejected, pos = [], False, 0
    for m in _INSERT.finditer(code):
        if m.start() < pos:
            continue
        v = _VALUES.match(code, m.end())
        if not v:
            rejected = True
            continue
        values, j = _values(code, v.end())
        semi = _SEMI.match(code, j) if values is not None else None
        if values is None or semi is None or len(values) != 7:
            rejected = True
            continue
        rows.append(tuple(values))
        pos = semi.end()
    return rows, rejected


def customers(folder: str):
    rows, rejects = [], []
    for r in read_lines(folder, "customers_sql_lines"):
        got, rejected = dump_line(strip_sql_comment(strip_cr(r["line"])))
        rows.extend(got)
        if rejected:
            rejects.append((r["file_name"], r["line_no"], r["line"]))
    return rows, rejects


def declared_columns(folder: str):
    files = {}
    for r in read_lines(folder, "customers_sql_lines"):
        files.setdefault((r["file_name"], r["received_at"]), {})[r["line_no"]] = strip_cr(r["line"])
    out = set()
    pattern = re.compile(r"(?is)\bCREATE[ \t]+TABLE[ \t]+clientes[ \t]*\((.*?)\);")
    fallback = CUSTOMERS
    for (name, _), lines in files.items():
        text = "\n".join(lines[k] for k in sorted(lines))
        m = pattern.search(text)
        names = fallback
        if m:
            items, depth, cur = [], 0, []
            for ch in m.group(1):
                if ch == "(":
                    depth += 1
                elif ch == ")":
                    depth -= 1
                if ch == "," and depth == 0:
                    items.append("".join(cur))
                    cur = []
                else:
                    cur.append(ch)
            items.append("".join(cur))
            names = [it.split()[0] for it in items if it.split()]
        for i, col in enumerate(names, start=1):
            out.add((name, i, col))
    return out


def _nominal_day(file_name: str):
    import datetime as dt

    for m in re.finditer(r"(?<![0-9])([0-9]{8})(?![0-9])", file_name):
        try:
            return dt.datetime.strptime(m.group(1), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    return None


def delivery_summary(folder: str) -> dict:
    """Per (source, file_name, received_at): [lines, landed, rejected, late]."""
    import datetime as dt

    out = {}

    def bump(source, r, landed=0, rejected=0):
        key = (source, r["file_name"], r["received_at"])
        entry = out.setdefault(key, [0, 0, 0, None])
        entry[0] += 1
        entry[1] += landed
        entry[2] += rejected
        day = _nominal_day(r["file_name"])
        received = r["received_at"]
        if received.tzinfo is None:
            received = received.replace(tzinfo=dt.timezone.utc)
        entry[3] = None if day is None else (received - day) >= dt.timedelta(days=7)

    for r in read_lines(folder, "affiliation_txt_lines"):
        text = strip_cr(r["line"])
        blank = text.strip(" \t") == ""
        n = 0 if blank else len(split_csv(text))
        bump("affiliation", r, int(not blank and n <= 4), int(not blank and n > 4))
    lines = read_lines(folder, "behaviour_csv_lines")
    headers = behaviour_headers(lines)
    for r in lines:
        text = strip_cr(r["line"])
        key = (r["file_name"], r["received_at"])
        data = text.strip(" \t") != "" and r["line_no"] != headers[key][0]
        n = len(split_csv(text)) if data else 0
        size = len(headers[key][1].split(",")) if key in headers else 0
        bump("behaviour", r, int(data and n <= size), int(data and n > size))
    for r in read_lines(folder, "customers_sql_lines"):
        got, rejected = dump_line(strip_sql_comment(strip_cr(r["line"])))
        bump("customers", r, len(got), int(rejected))
    return out
