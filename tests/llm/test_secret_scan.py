from __future__ import annotations

import re
from dataclasses import replace

from made_rows import ODD_ROWS
from sessionlens.llm.secret_scan import RULES, find_secrets, scan_new_contents

# Made-up credentials; none of them opens anything.
TEXTS = ['é password = "hunter2hunter2" then token:abc and API_KEY=abcdef-123', "secret: token: abcdefgh", "AKIA" + "A1" * 10 + " AKIASHORT",
         "0123456789abcdef" * 3 + "g" + "a" * 23, "😀😀 secret='zzzzzzz' " * 40, "-----BEGIN RSA PRIVATE KEY-----"]


def plain(text):
    patterns = [(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24), ("-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1)]
    found = [(m.start(), i, m.end()) for i, (p, g, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return [(RULES[i].kind, start, end) for start, i, end in sorted(found)]


def test_spans_and_ledger(spark):
    rows = [(f"path{i % 3}", i, t) for i, (_, t) in enumerate(ODD_ROWS)] + [(f"p{i}", v, t) for i, t in enumerate(TEXTS) for v in (1, 2)]
    versions = spark.createDataFrame(rows, "path string, blob int, text string")
    found, ledger = find_secrets(versions)
    expected = sorted((p, v, plain(t)) for p, v, t in rows)
    assert sorted((r.version.path, r.version.blob, [tuple(f) for f in r.findings]) for r in found.collect()) == expected
    assert ledger.count() == len(RULES) * len({t or "" for *_, t in rows})

    # Later, only the unseen content and the changed rule are scanned.
    more = versions.union(spark.createDataFrame([("new", 1, "passwd=qwertyuiop")], versions.schema))
    changed = (replace(RULES[0], version=2), *RULES[1:])
    added = scan_new_contents(more, ledger, changed)
    assert added.filter("kind <> 'assign'").count() == len(RULES) - 1
    assert added.filter("kind = 'assign' and version = 2").count() == len({t or "" for *_, t in rows}) + 1
    assert scan_new_contents(versions, ledger).count() == 0
    again, _ = find_secrets(more, ledger, changed)
    assert sorted((r.version.path, r.version.blob, [tuple(f) for f in r.findings]) for r in again.collect() if r.version.path != "new") == expected
    assert find_secrets(versions.limit(0))[0].count() == 0
