from civicspark.llm.licenses import WORDINGS, Recogniser, license_notices
from tests.llm.corpus import documents


def test_every_wording_is_recognised_with_small_changes():
    recognise = Recogniser().in_line
    for name, _, wording in WORDINGS:
        assert recognise(wording)[0] == name
        assert recognise(wording)[2:] == ([], [])
    assert recognise("licensed under the MIT license")[0] == "MIT"
    assert recognise("This software is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0"
    assert recognise("Licensed under CC BY-NC 3.0.") is None
    assert recognise("A driving license costs more than it did last year, says the mayor.") is None


def test_notices_inside_paragraphs_and_over_line_breaks_are_found():
    found = lambda text: [(line, name) for line, name, *_ in Recogniser().notices(text)]
    assert found("This package is released under the MIT License and maintained by volunteers.") == [(0, "MIT")]
    assert found("""Copyright 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""") == [(2, "MIT")]
    assert found("""Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""") == [(0, "BSD-3-Clause")]
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    for kind, version, name in [("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0")]:
        assert found(header.format(kind, version)) == [(1, name)]
    assert found("x = 1\n// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Linux-syscall-note)\n") == [(1, "MIT"), (1, "GPL-2.0")]
    assert found("# SPDX-License-Identifier: ISC") == [(0, "ISC")]
    assert found("All rights reserved. The data are licensed under CC BY 4.0. Ask us.") == [(0, "proprietary"), (0, "CC-BY-4.0")]
    assert found("Many people compare the MIT License with others before they choose a license.") == []


def test_notices_of_common_licenses_are_found():
    found = lambda text: [(line, name) for line, name, *_ in Recogniser().notices(text)]
    assert found("""/* Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies. */""") == [(0, "ISC")]
    assert found("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)") == [(0, "BSL-1.0")]
    assert found("""This program and the accompanying materials are made
available under the terms of the Eclipse Public License v2.0
which accompanies this distribution""") == [(0, "EPL-2.0")]
    assert found("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.") == [(0, "Unlicense")]
    assert found("Photos are licensed under CC BY-SA 3.0 and may be shared.") == [(0, "CC-BY-SA-3.0")]
    assert found("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.") == [(0, "CC-BY-SA-3.0")]


def test_denied_licenses_are_no_notices():
    found = lambda text: [name for _, name, *_ in Recogniser().notices(text)]
    assert found("This code is not released under the MIT License.") == []
    assert found("It is no longer licensed under the Apache License, Version 2.0. It is released under the MIT License.") == ["MIT"]
    assert found("Not Licensed under CC BY 4.0.") == []


def test_all_wordings_are_found_in_each_others_company():
    """Every pair of made-up neighbours in one paragraph is found, as comparing all stretches with all wordings would."""
    recogniser = Recogniser()
    for (first, _, one), (second, _, other) in zip(WORDINGS, WORDINGS[7:] + WORDINGS[:7]):
        text = f"Some words of the authors come first here. {one.rstrip('.')}. Then they add a few more words in between. {other.rstrip('.')}. That is all."
        assert [name for _, name, *_ in recogniser.notices(text)] == [first, second], text


def test_notices_are_reported_by_line(spark):
    docs = documents(spark, ["first\nReleased under the MIT License.\nlast", None, "", "no notice", (None, "Licensed under CC BY-NC 4.0."), "All rights reserved.\nLicensed under the Apache License, Version 2.0."]) \
        .withColumnRenamed("lang", "license")
    got = {(r.doc_id, r.line, r.license) for r in license_notices(docs).collect()}
    assert got == {(0, 1, "MIT"), (None, 0, "CC-BY-NC-4.0"), (5, 0, "proprietary"), (5, 1, "Apache-2.0")}
    assert license_notices(docs.limit(0)).count() == 0
