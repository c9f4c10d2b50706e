"""WARC archives: captures written, revisits resolved and records assembled; licences of files and folders."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from epistrata.llm.licences import scan_licences
from epistrata.llm.warc import assemble_captures, parse_records, read_records, write_archives


def test_captures_survive_the_round_trip(spark, tmp_path):
    big, bigger = "é" * 600, "<p>text</p>\r\n\r\n" * 9000
    rows = [(1, "http://a.example/x?q=1#top", big), (2, "http://a.example/y", big), (3, None, big), (4, "u v", "small"),
            (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", bigger), (8, "u", bigger), (None, "u", "no id")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")
    folder = f"file://{tmp_path}/out"
    write_archives(pages.repartition(2), folder)
    found = assemble_captures(read_records(spark, folder)).collect()
    assert len(found) == len(rows)
    by_record = {r["record_id"]: r for r in found}
    page = {r["record_id"]: r["fields"]["page-id"] for r in found}
    assert all(r["request"]["record_id"] and r["metadata"]["record_id"] for r in found)
    revisits = sorted((page[r["record_id"]], page[r["refers_to"]]) for r in found if r["type"] == "revisit")
    assert revisits == [("1", "3"), ("2", "3")]
    texts = {str(i): (html or "").encode() for i, _, html in rows if i} | {"": b"no id"}
    for r in found:
        text = texts[page[r["record_id"]]]
        assert (r["payload_digest"], r["payload_bytes"]) == (hashlib.sha1(text).hexdigest(), len(text))
        stored = r if r["type"] == "response" else by_record[r["refers_to"]]
        assert bytes(stored["payload"]) == text
    write_archives(pages.limit(0), f"file://{tmp_path}/none")
    assert assemble_captures(read_records(spark, f"file://{tmp_path}/none")).count() == 0


def test_archives_are_read_in_pieces_of_any_size(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "text")], "page_id long, url string, html string")
    write_archives(pages, f"file://{tmp_path}/out")
    data = next(Path(tmp_path, "out", "archives").glob("*.gz")).read_bytes()
    whole = list(parse_records(iter([data])))
    assert [h["warc-type"] for h, _ in whole] == ["response", "request", "metadata"]
    assert list(parse_records(data[i:i + 7] for i in range(0, len(data), 7))) == whole


def test_licences_of_files_and_folders(spark):
    rows = [(1, "a/LICENSE", "The MIT License (MIT)\nCopyright"), (2, "a/b/c/x.py", "print()"),
            (3, "a/b/COPYING.txt", "x\nLicenced under the Apache License, version 2.0 (the \"License\");"),
            (4, "q/y", "SPDX-License-Identifier: BSD-3-Clause"), (5, "LICENSE", "licensed under cc by-sa 4.0"), (6, "q/z", None),
            (7, None, ""), (8, "a/k", "this license agreement is between two parties and says nothing more"),
            (9, "a/b2/x", "no notice"), (4, "q/y", "SPDX-License-Identifier: BSD-3-Clause")]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, path string, text string, licence string")
    found = sorted((r["doc_id"], r["licence"], r["origin"], r["licence_path"]) for r in scan_licences(files).collect())
    assert [(a, b, c, d) for a, b, c, d in found if c == "notice"] == [
        (1, "MIT", "notice", None), (3, "Apache-2.0", "notice", None), (4, "BSD-3-Clause", "notice", None),
        (4, "BSD-3-Clause", "notice", None), (5, "CC-BY-SA-4.0", "notice", None)]
    assert [(a, b, d) for a, b, c, d in found if c == "folder"] == [
        (2, "Apache-2.0", "a/b/COPYING.txt"), (6, "CC-BY-SA-4.0", "LICENSE"), (8, "MIT", "a/LICENSE"),
        (9, "MIT", "a/LICENSE")]
    nothing = spark.createDataFrame([(1, "a/b", "text")], "doc_id long, path string, text string")
    assert [tuple(r) for r in scan_licences(nothing).collect()] == [(1, "a/b", None, None, None, None)]
    assert scan_licences(nothing.limit(0)).count() == 0


def test_licences_by_headers_and_bodies(spark):
    """Standard texts without a line that names the licence, in comments and with lines broken anywhere."""
    mit = ("Copyright (c) 2020 A. Nyone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this "
           "software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including "
           "without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the "
           "Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n")
    gpl = ("# This file is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later "
           "version.\nimport os\n")
    isc = ("/* Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, "
           "provided that the above\n * copyright notice and this permission notice appear in all copies.\n *\n * THE SOFTWARE IS PROVIDED "
           "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES\n * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF\n * "
           "MERCHANTABILITY AND FITNESS. */\nint main() {}\n")
    title = ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. "
             "<https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing "
             "it is not allowed.\n")
    rows = [("a/LICENSE", mit), ("a/b/c/x.py", "print()"), ("a/2.py", gpl.format(2)), ("a/3.py", gpl.format(3)), ("a/i.c", isc),
            ("l/COPYING", title), ("l/m/y", None), ("z", "Permission is hereby granted to enter the garden on Sundays.")]
    files = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, path string, text string")
    found = {r["path"]: r["licence"] for r in scan_licences(files).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/c/x.py": "MIT", "a/2.py": "GPL-2.0", "a/3.py": "GPL-3.0", "a/i.c": "ISC",
                     "l/COPYING": "LGPL-3.0", "l/m/y": "LGPL-3.0", "z": None}


def test_files_without_a_path_share_nothing(spark):
    rows = [(1, None, "Released under the MIT License"), (2, None, "a poem"), (3, None, None), (4, "LICENSE", "MIT License"), (5, None, "")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.path, r.licence) for r in found} == {1: (None, "MIT"), 2: (None, None), 3: (None, None), 4: ("LICENSE", "MIT"),
                                                              5: (None, None)}


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "x") for i in range(40)], "page_id long, url string, html string")
    write_archives(pages.repartition(8), f"file://{tmp_path}/out")
    records = read_records(spark, f"file://{tmp_path}/out")
    archives = len(list(Path(tmp_path, "out", "archives").glob("*.gz")))
    assert archives > 1 and records.select(F.spark_partition_id()).distinct().count() > 1
