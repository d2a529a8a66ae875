"""Plain-Python reference implementations used to check the Spark operators.

The N-Triples tokenizer here is a hand-written scanner, independent of the
regular expression the library uses.
"""

from __future__ import annotations

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"


def _skip_ws(s: str, i: int) -> int:
    while i < len(s) and s[i] in " \t":
        i += 1
    return i


def _iri(s: str, i: int):
    if i < len(s) and s[i] == "<":
        j = s.find(">", i + 1)
        if j >= 0:
            return s[i : j + 1], j + 1
    return None, i


def _blank(s: str, i: int):
    if s.startswith("_:", i):
        j = i + 2
        while j < len(s) and s[j] not in ' \t<>"#' and s[j] not in "\n\r\x0b\x0c":
            j += 1
        while j > i + 2 and s[j - 1] == ".":
            j -= 1
        if j > i + 2:
            return s[i:j], j
    return None, i


def _literal(s: str, i: int):
    if i >= len(s) or s[i] != '"':
        return None, i
    j = i + 1
    while j < len(s):
        if s[j] == "\\":
            j += 2
            continue
        if s[j] == '"':
            break
        j += 1
    if j >= len(s):
        return None, i
    j += 1
    if s.startswith("^^", j):
        iri, k = _iri(s, j + 2)
        if iri is None:
            return None, i
        j = k
    elif j < len(s) and s[j] == "@":
        k = j + 1
        while k < len(s) and (s[k].isascii() and (s[k].isalnum() or s[k] == "-")):
            k += 1
        if k == j + 1:
            return None, i
        j = k
    return s[i:j], j


def parse_line(line: str):
    """('blank'|'comment'|'statement'|'malformed', (s, p, o) or None)."""
    stripped = line.strip(" \t")
    if stripped == "":
        return "blank", None
    if stripped.startswith("#"):
        return "comment", None
    i = _skip_ws(line, 0)
    subj, i2 = _iri(line, i)
    if subj is None:
        subj, i2 = _blank(line, i)
    if subj is None:
        return "malformed", None
    i = _skip_ws(line, i2)
    prop, i2 = _iri(line, i)
    if prop is None:
        return "malformed", None
    i = _skip_ws(line, i2)
    obj = None
    for reader in (_iri, _blank, _literal):
        obj, i2 = reader(line, i)
        if obj is not None:
            break
    if obj is None:
        return "malformed", None
    i = _skip_ws(line, i2)
    if i >= len(line) or line[i] != ".":
        return "malformed", None
    i = _skip_ws(line, i + 1)
    if i < len(line) and line[i] != "#":
        return "malformed", None
    return "statement", (subj, prop, obj)


def clean_iri(t: str) -> str:
    return t.replace("<", "").replace(">", "").replace("http://", "")


def clean_object(t: str) -> str:
    if not t.startswith('"'):
        return clean_iri(t)
    j = 1
    while True:
        if t[j] == "\\":
            j += 2
            continue
        if t[j] == '"':
            break
        j += 1
    return t[: j + 1] + clean_iri(t[j + 1 :])


def facts(rows):
    """rows: iterable of (source_file, line_no, line) -> list of cleaned facts, copies once."""
    seen = {}
    for f, n, line in rows:
        seen[(f, n)] = line
    out = []
    for (f, n), line in seen.items():
        kind, terms = parse_line(line)
        if kind != "statement":
            continue
        s, p, o = terms
        out.append((f, n, clean_iri(s), None if p == RDF_TYPE else clean_iri(p), clean_object(o)))
    return out


def subject_class(fs):
    by = {}
    for f, n, s, p, o in fs:
        by.setdefault(s, []).append(((f, n), p, o))
    out = {}
    for s, items in by.items():
        items.sort()
        types = [o for _, p, o in items if p is None]
        props = {p for _, p, _ in items if p is not None}
        out[s] = (types[-1] if types else "untyped", types, len(props))
    return out


def last_values(fs):
    out = {}
    for f, n, s, p, o in fs:
        if p is None:
            continue
        key = (s, p)
        prev = out.get(key)
        count = (prev[2] if prev else 0) + 1
        if prev is None or (f, n) > prev[0]:
            out[key] = ((f, n), o, count)
        else:
            out[key] = (prev[0], prev[1], count)
    return {k: (v[1], v[2]) for k, v in out.items()}
