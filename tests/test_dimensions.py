"""Calendar, seeded dimensions, insert-only merges and CSV tapes."""

import datetime as dt
import os
import tempfile
from lockdesk.sources.tables import load_csv_tape


def test_csv_tape(spark):
    d = tempfile.mkdtemp(prefix="tape-", dir="/tmp")
    p = os.path.join(d, "tape.csv")
    with open(p, "w") as fh:
        # A two-row tape made up for the test.
        fh.write("lock_id,status,original_upb\nL1,locked,100000.5\nL2, Funded ,200000\n")
    inferred = load_csv_tape(spark, p)
    assert dict(inferred.dtypes)["original_upb"] == "double"
    typed = load_csv_tape(spark, p, "lock_id string, status string, original_upb decimal(18,2)")
    assert typed.count() == 2 and dict(typed.dtypes)["original_upb"] == "decimal(18,2)"


def test_csv_text_comes_back_as_it_was(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tape-", dir="/tmp"), "tape.csv")
    rows = [("a, b", 1), ('say "hi"', 2), ("two\nlines", 3), ("  outer  ", None), ("", 5), (None, 6), ("\\", 7), ('"', 8)]
    with open(path, "w", newline="") as fh:
        fh.write("n,text\n")
        for text, n in rows:
            quoted = "" if text is None else '"' + text.replace('"', '""') + '"'
            fh.write(f"{'' if n is None else n},{quoted}\n")
    assert [(r.text, r.n) for r in load_csv_tape(spark, path, "text string, n int").collect()] == rows
