"""Licence lookup: spelling, case and punctuation don't matter, other words do."""

import textwrap
from importlib.resources import files

from tablewright.llm import licences


def test_notices_and_whole_texts(spark):
    full = "MIT Licence\n\nCopyright (c) 2020 Somebody Made Up\n\nPermission is hereby granted, free of charge."
    known = licences.known_licences(spark).union(spark.createDataFrame([("MIT-text", full), ("none", "?")], "a string, b string"))
    rows = {1: "Some text.\nLICENSED under the apache licence - version 2.0\nmore", 2: None, 3: "",
            4: "Licensed under the Apache License, Version 2.1.", 5: "Released under the MIT License.",
            6: "mit license\nCopyright 2024 Another One\nPermission is hereby granted; free of charge",
            7: "licensed under the GNU General Public License, Version 3.0\n\nReleased under the MIT License.\n?"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id int, text string, licence string")
    got = {r.doc_id: (r.licences, r.n_notices, r.whole_text) for r in licences.find_licences(docs, known).collect()}
    none = ([], 0, False)
    assert got == {1: (["Apache-2.0"], 1, False), 2: none, 3: none, 4: none, 5: (["MIT"], 1, True),
                   6: (["MIT-text"], 0, True), 7: (["GPL-3.0", "MIT"], 2, False)}
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_full_texts_in_other_form(spark):
    folder = files("tablewright.llm").joinpath("licence_texts")
    text = lambda name: folder.joinpath(f"{name}.txt").read_text()
    # Lines are broken anew, so that any word may start one; the holder is made up.
    wrapped = lambda name, width: "\n".join(
        line if "Copyright (" in line else textwrap.fill(line, width, break_on_hyphens=False) for line in text(name).split("\n"))
    mit = wrapped("MIT", 33).replace("<year> <copyright holders>", "2019 Nobody Inc.").upper().replace(",", " ;")
    rows = [("MIT", mit), ("MIT", mit.partition("\n\n")[2]), ("BSD-3-Clause", wrapped("BSD-3-Clause", 50)),
            ("Apache-2.0", text("Apache-2.0").replace("License", "Licence")), ("GPL-3.0", wrapped("GPL-3.0", 61)),
            (None, text("MIT").replace("free of charge", "for a fee")), (None, "word " * 400_000), ("MIT", mit)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string")
    out = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(docs.union(docs)).collect()}
    assert out == {i: ([name] if name else [], bool(name)) for i, (name, _) in enumerate(rows)}
