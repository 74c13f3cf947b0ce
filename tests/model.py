"""A plain-Python statement of the counting rules, used to check the Spark plans."""

from __future__ import annotations

import collections
import re
from urllib.parse import unquote

import pyarrow.parquet as pq

TOKEN = re.compile(r'[^ .:;\-_,+#&<>\[\]()/\\"\r\n]+')
KEYWORDS = ("education", "politics", "sports", "agriculture")


def entity(path: str) -> str:
    return unquote(path.rsplit("/", 1)[-1])


def tokens(line):
    return TOKEN.findall(line) if line is not None else []


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def lines(data_dir: str, keep_hidden: bool = False):
    """(path, offset, entity, line) once per (path, offset), hidden files dropped."""
    captured = table(data_dir, "page_lines").drop_duplicates(["path", "offset"])
    out = []
    for path, offset, line in zip(captured.path, captured.offset, captured.line):
        ent = entity(path)
        if not keep_hidden and ent[:1] in ("_", "."):
            continue
        if line is not None and offset == 0 and line.startswith("﻿"):
            line = line[1:]
        out.append((path, int(offset), ent, line))
    return out


def counts(rows, keywords=KEYWORDS):
    """{(entity, keyword): hits} over (.., entity, line) rows."""
    found = collections.Counter()
    for *_, ent, line in rows:
        for tok in tokens(line):
            low = tok.lower()
            if low in keywords:
                found[(ent, low)] += 1
    return found


def top_k(found, k=3):
    out = []
    for kw in sorted({k_ for _, k_ in found}):
        ranked = sorted(((e, n) for (e, k_), n in found.items() if k_ == kw), key=lambda x: (-x[1], x[0].encode()))
        out += [(kw, i + 1, e, n) for i, (e, n) in enumerate(ranked[:k])]
    return out
