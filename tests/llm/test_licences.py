"""Licence recognition on notices and full texts in many layouts."""

from shopledger.llm.licences import NAMES, scan_licences

MIT = """/* Copyright (c) 2020 Some Body
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal in it.
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the Software.
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
 * IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
 * FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. */"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU %s Public License as published by
# the Free Software Foundation, either version %s of the License, or
# (at your option) any later version.
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
# You should have received a copy of the GNU %s Public License
# along with this %s."""
CASES = [
    (GPL % ("General", "3", "General", "program"), ["GPL-3.0-or-later"], 0),
    (GPL % ("General", "2", "General", "program"), ["GPL-2.0-or-later"], 0),
    (GPL % ("Lesser General", "2.1", "Lesser General", "library"), ["LGPL-2.1-or-later"], 0),
    (GPL % ("Affero General", "3", "Affero General", "program"), ["AGPL-3.0-or-later"], 0),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright", ["GPL-3.0"], 0),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"], 0),
    ("Licensed under either of\n * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)\n"
     " * MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT)\nat your option.", ["Apache-2.0", "MIT"], 0),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], 0),
    ("License: GPL-2.0-only or MIT", ["GPL-2.0-only", "MIT"], 0),
    ("Released\nunder CC BY 4.0.", ["CC-BY-4.0"], 0),
    ("Released  under\n# CC BY 4.0.", ["CC-BY-4.0"], 0),
    ("Covered under GPLv3.", ["GPL-3.0"], 0),
    ("This project is not licensed under the GPL version 3.", [], 0),
    ("It is no longer available under the terms of the MIT license, but released under MPL 2.0.", ["MPL-2.0"], 0),
    ("Published by MIT Press in 1999.", [], 0),
    ("Distributed by MIT students every year.", [], 0),
    ("This work is dedicated to the public domain under CC0 1.0.", ["CC0-1.0"], 0),
    ("License: GPL-3.0-or-later", ["GPL-3.0-or-later"], 0),
    ("SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"], 0),
    ("Do not worry. Licensed under EUPL-1.2.", ["EUPL-1.2"], 0),
    (None, [], 0),
    ("", [], 0),
    ("I lost my driving licence and my permission slip.", [], 0),
    ("text\nReleased under the MIT License.\nmore text", ["MIT"], 0),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], 0),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"], 0),
    ("Licensed under the Apache License, Version 2.0 (the License);\n# you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at x. Software distributed under the License is distributed on an \"AS IS\" BASIS, "
     "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND", ["Apache-2.0"], 0),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], 0),
    (MIT, ["MIT"], 0),
    (MIT + "\n" + "filler word " * 20_000 + "\nReleased under the GPL version 2", ["GPL-2.0", "MIT"], 0),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.", [], 1),
]


def test_cases(spark):
    df = spark.createDataFrame([(i, c[0], "kept") for i, c in enumerate(CASES)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in scan_licences(df).collect()}
    for i, (_, licences, loose) in enumerate(CASES):
        assert (got[i].licences, len(got[i].loose_ends), got[i].source) == (licences, loose, "kept"), i


def test_every_name_is_recognised(spark):
    rows = [(k, f"Released under the {n}!") for k, v in NAMES.items() for n in v]
    for r in scan_licences(spark.createDataFrame(rows, "want string, text string")).collect():
        assert r.licences == [r.want], r.text


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
