"""Reading landed lines straight from delimited text files."""

import os
import tempfile

from filmtally.operators import parsing
from filmtally.sources.landed import read_text_lines


def test_latin1_text_files_parse_like_landed_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up catalogue file in Latin-1, with a CRLF line and an accented title.
    with open(os.path.join(folder, "u.item"), "wb") as out:
        out.write("1|Café||||0|1\r\n2|Noël|x\n3|Plain\n".encode("latin-1"))
    lines = read_text_lines(spark, folder)
    rows = sorted((r.line for r in lines.collect()))
    # The reader ends a line at \n or \r\n, so no carriage return is left.
    assert rows == ["1|Café||||0|1", "2|Noël|x", "3|Plain"]
    as_bytes = lines.selectExpr("file_name", "0 AS line_no", "encode(line, 'ISO-8859-1') AS line")
    parsed = sorted(tuple(r) for r in parsing.parse_movie_lines(as_bytes).collect())
    assert parsed == [(1, "Café"), (2, "Noël"), (3, "Plain")]
