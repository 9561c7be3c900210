"""Test license detection on synthetic documents."""

from spinney.llm import queries
from spinney.llm.licenses import find_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_column,
)

BSD = [
    "Copyright (c) 2020 Somebody. All rights reserved.\n * Redistribution and use in source and binary forms, with or\n"
    " * without modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n",
    " * 3. No name may be used to endorse or promote products derived\n *    from this software.\n",
]
GPL = (
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General"
    " Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
    "# (at your option) any later version."
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software. "
MIT_NOTICE = "The notice and this permission notice shall be included in all copies or substantial portions. "

LICENSE_CASES = {
    "".join(BSD): (["BSD-3-Clause"], "permissive"),
    "".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    GPL.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "Distributed under GPLv2": (["GPL-2.0"], "copyleft"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: (["MIT-0"], "permissive"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0\nint x;": (["Apache-2.0"], "permissive"),
    "SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: (Apache-2.0 AND LGPL-2.1+)": (
        ["Apache-2.0", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    "SPDX-License-Identifier: (GPL-2.0 WITH A-note) OR 0BSD OR Zlib": (
        ["0BSD", "GPL-2.0", "Zlib"],
        "copyleft",
    ),
    "a or b\n# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: EPL-2.0": (
        ["EPL-2.0", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: ISC AND CC-BY-ND-4.0": (
        ["CC-BY-ND-4.0", "ISC"],
        "restricted",
    ),
    "SPDX-License-Identifier: CC0-1.0 OR Unlicense": (
        ["CC0-1.0", "Unlicense"],
        "public domain",
    ),
    "SPDX-License-Identifier: UNLICENSED": (["UNLICENSED"], "unclassified"),
    "Name: thing\nLicense: GPLv2+\nSize: 3": (["GPL-2.0-or-later"], "copyleft"),
    '{\n  "license": "ISC",\n}': (["ISC"], "permissive"),
    "Licence: CC BY-NC 4.0": (["CC-BY-NC-4.0"], "restricted"),
    "Dual licensed under the MIT and GPL licenses.": (["GPL", "MIT"], "copyleft"),
    "Licensed under either the Apache License, Version 2.0 or the MIT license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "Licensed under the 3-clause BSD license.": (["BSD-3-Clause"], "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Driving licence: MIT staff need one from 2020 or later.": ([], None),
    "SPDX-License-Identifier: MadeUp-1.1": (["MADEUP-1.1"], "unclassified"),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE\nLicensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "Released under the MIT License. " * 3
    + "All rights reserved.": (["MIT"], "permissive"),
    "This text is in the public domain.": (["Public-Domain"], "public domain"),
    generate_text(0, 50_000)
    + "\nAll rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the GPL. Someone at MIT lost a driving licence.": (
        [],
        None,
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}


def test_detects_license_statements_in_every_row(spark):
    cases = list(LICENSE_CASES.items()) * 2
    docs_df = documents(
        spark, [(i % 7 or None, text) for i, (text, _) in enumerate(cases)]
    )
    rows = find_licenses(docs_df).collect()
    assert [(row.licenses, row.category) for row in rows] == [
        expected for _, expected in cases
    ]
    assert rows[0].sentences == [
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
    ]
    assert rows[2].sentences == ["gpl=3", "or_later"]


def test_unknown_license_sentence_prevents_sequence_match(spark):
    (row,) = find_licenses(
        documents(spark, [(1, f"{MIT_GRANT}A fee buys the license. {MIT_NOTICE}")])
    ).collect()
    assert (
        row.sentences == ["mit_grant", "unknown", "mit_notice"]
        and "MIT" not in row.licenses
    )


def test_query_detects_licenses_in_sample_data(spark, medium_tables):
    license_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    rows = collect_by_id(queries.license_statements(spark, medium_tables))
    for doc_id, text in read_column(medium_tables, "documents", "text").items():
        expected = [name for line, name in license_by_line.items() if line in text]
        expected = expected or ["All-Rights-Reserved"] * (
            "All rights reserved." in text
        )
        assert rows[doc_id][1:3] == (len(expected), ",".join(expected))
    assert sum(row.n_licenses for row in rows.values()) > 10
