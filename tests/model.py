"""A direct, row-at-a-time statement of the corpus rules in plain Python.

It exists only for tests: the Spark jobs must give the same rows.  Every rule
is written with Python's own string, base64, gzip and codec behavior, so the
comparison also checks that the Spark expressions reproduce it.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib

import pyarrow.parquet as pq

CATALOG_LISTS = {
    "COBOL": {"cbl", "cob", "cobol", "cpy", "ccp", "wks", "pco"},
    "REXX": {"rexx", "rex", "rx", "rxj", "pprx", "orx", "rexg", "exec"},
    "RPGLE": {"rpgle", "sqlrpgle", "rpg", "dds"},
}
REPO_LANG = {
    **{e: "JCL" for e in ("jcl", "job", "proc", "prc", "cntl")},
    **{e: "PL/I" for e in ("pli", "pl1", "plinc")},
    **{e: "HLASM" for e in ("hla", "hlasm", "assemble")},
    **{e: "BMS" for e in ("bms", "bmc")},
}
REPO_EXTS = tuple(REPO_LANG)
_B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?")


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def b64_text(s, charset="latin-1"):
    if s is None or not _B64.fullmatch(s):
        return None
    padded = s + "=" * (-len(s) % 4)
    try:
        raw = base64.b64decode(padded, validate=True)
    except binascii.Error:
        return None
    try:
        return raw.decode(charset)
    except UnicodeDecodeError:
        return None


def gate(text, lo=10, hi=10_000, max_tokens=128_000):
    """(reason, lines, tokens): reason None when the text passes."""
    if text is None:
        return "unreadable", None, None
    if text == "":
        return "empty", None, None
    lines = len(text.splitlines())
    if not lo <= lines <= hi:
        return "line_count", lines, None
    tokens = len(text.split())
    if tokens > max_tokens:
        return "token_count", lines, tokens
    return None, lines, tokens


def license_label(name, keys):
    if name is None:
        return "no_license"
    k = name.strip().lower()
    if not k:
        return "no_license"
    if k in keys or "mit" in k or "apache" in k or k.startswith("bsd"):
        return "permissive"
    return "no_license"


def path_ext(p):
    return p.rsplit(".", 1)[-1].lower() if p and "." in p else ""


def dedup(files):
    best = {}
    for f in files:
        cur = best.get(f["id"])
        key = (f["path"], _neg(f["repo_name"]))
        if cur is None or key > (cur["path"], _neg(cur["repo_name"])):
            best[f["id"]] = f
    return best


def _neg(s):
    return tuple(-ord(c) for c in s) + (1,)


def repo_rows(root, keys):
    files, contents, lic = table(root, "repo_files"), table(root, "repo_contents"), table(root, "repo_licenses")
    cmap = {c["id"]: c for c in contents}
    lmap = {}
    for row in lic:
        lmap.setdefault(row["repo_name"], []).append(row["license"])
    out = []
    for f in dedup(files).values():
        if not any(f["path"].endswith("." + e) for e in REPO_EXTS):
            continue
        c = cmap.get(f["id"])
        if c is None or c["binary"] is not False or c["size"] is None or c["size"] >= 2_000_000:
            continue
        ext = path_ext(f["path"])
        text = b64_text(c["content"])
        reason, _, tokens = gate(text)
        for license in lmap.get(f["repo_name"], [None]):
            if reason is None and ext in REPO_LANG:
                out.append((text, f["repo_name"], f["path"], REPO_LANG[ext], ext, license_label(license, keys),
                            tuple([license]) if license else tuple(), "https://github.com", "bigquery", tokens,
                            "", "", ""))
    return out


def gunzip(payload):
    if payload is None:
        return None
    d = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        out = d.decompress(payload) + d.flush()
    except zlib.error:
        return None
    return out if d.eof and not d.unused_data else None


def decode(raw, enc):
    if raw is None or enc is None:
        return None
    name = enc.lower()
    try:
        if name == "utf-16":
            if raw[:2] == b"\xff\xfe":
                return raw[2:].decode("utf-16-le")
            if raw[:2] == b"\xfe\xff":
                return raw[2:].decode("utf-16-be")
            return raw.decode("utf-16-le")
        codec = {"utf-8": "utf-8", "iso-8859-1": "latin-1", "windows-1252": "cp1252", "ibm037": "cp037"}.get(name)
        return None if codec is None else raw.decode(codec)
    except UnicodeDecodeError:
        return None


def commit_text(ts):
    if ts is None:
        return None
    s = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return s + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def catalog_outcomes(root, languages=("COBOL", "REXX", "RPGLE"), test_extension=True):
    cat, store = table(root, "file_catalog"), {b["blob_id"]: b["payload"] for b in table(root, "blob_store")}
    out = []
    for lang in languages:
        allow = CATALOG_LISTS.get(lang.upper())
        for r in cat:
            if r["language"] != lang:
                continue
            e = (r["extension"] or "").lower().lstrip(".")
            if test_extension and allow is not None and e not in allow:
                out.append((r, "bad_extension", None, None))
                continue
            content = decode(gunzip(store.get(r["blob_id"])), r["src_encoding"])
            reason, _, tokens = gate(content)
            out.append((r, reason, content, tokens))
    return out


def catalog_rows(root, languages=("COBOL", "REXX", "RPGLE")):
    rows = []
    for r, reason, content, tokens in catalog_outcomes(root, languages):
        if reason is None:
            rows.append((content, r["repo_name"], r["path"], r["language"], r["extension"], r["license_type"],
                         tuple(r["detected_licenses"]) if r["detected_licenses"] is not None else None,
                         "https://github.com", "stack", tokens, r["revision_id"], commit_text(r["committer_date"]),
                         r["branch_name"]))
    return rows


def projected(r, content):
    return (content, tuple(r["detected_licenses"]) if r["detected_licenses"] is not None else None,
            r["license_type"], "https://github.com", r["repo_name"], r["path"], r["language"], r["extension"],
            r["branch_name"], r["revision_id"], commit_text(r["committer_date"]))


def opened_catalog(root):
    store = {b["blob_id"]: b["payload"] for b in table(root, "blob_store")}
    out = []
    for r in table(root, "file_catalog"):
        payload = store.get(r["blob_id"])
        raw = gunzip(payload)
        out.append((r, payload is not None, raw, decode(raw, r["src_encoding"])))
    return out


def corpus(root, keys):
    return catalog_rows(root) + repo_rows(root, keys)


def repo_outcomes(root):
    """Outcome of every row that reaches the extension test of the repository ingest."""
    files, contents, lic = table(root, "repo_files"), table(root, "repo_contents"), table(root, "repo_licenses")
    cmap = {c["id"]: c for c in contents}
    lmap = {}
    for row in lic:
        lmap.setdefault(row["repo_name"], []).append(row["license"])
    out = []
    for f in dedup(files).values():
        if not any(f["path"].endswith("." + e) for e in REPO_EXTS):
            continue
        c = cmap.get(f["id"])
        if c is None or c["binary"] is not False or c["size"] is None or c["size"] >= 2_000_000:
            continue
        ext = path_ext(f["path"])
        reason = "bad_extension" if ext not in REPO_LANG else gate(b64_text(c["content"]))[0]
        out.extend([reason] * len(lmap.get(f["repo_name"], [None])))
    return out
