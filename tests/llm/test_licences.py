import random
import time

import pytest

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.licences import TEMPLATES, document_licences, find_licences, notices, train_licences


def made_up_prose(n, seed):
    rng = random.Random(seed)
    words = "the all under version public river of this general and work may use source stone in green software is to a".split()
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(3, 60))) for _ in range(n)]


def test_held_out_paragraphs():
    model = train_licences(made_up_prose(800, 1))
    rng = random.Random(5)
    for family, wordings in TEMPLATES.items():
        for wording in wordings:
            filler = made_up_prose(1, rng.randrange(99))[0].split()[:6]
            assert model.classify(wording)[0] == family
            assert model.classify(" ".join(filler) + " " + wording.upper())[0] == family
    unknown = [model.classify(p)[0] == "unknown" for p in made_up_prose(500, 2)]
    assert sum(unknown) >= 0.98 * len(unknown)


def test_notices_of_the_whole_table(spark, sf_dir):
    found = {(r.doc_id, r.paragraph): r for r in document_licences(spark, sf_dir).collect()}
    short = {wordings[0]: family for family, wordings in TEMPLATES.items()}
    expected = {}
    for row in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        for i, line in enumerate((row.text or "").split("\n")):
            if line in short:
                expected[row.doc_id, i] = short[line]
    assert expected and expected.keys() <= found.keys()
    assert all(found[k].family == family and found[k].confirmed for k, family in expected.items())
    assert {k for k, r in found.items() if r.confirmed} == expected.keys()


def test_wrapped_notices(spark):
    # Made-up documents around the usual headers of source files.
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License."""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at the address below."""
    narrow = "Redistribution and use\nin source and binary\nforms, with or without\nmodification, are\npermitted"
    apart = "Redistribution and use in source\n\nand binary forms, with or without modification"
    texts = [bsd, f"a stone\nby the river\n{gpl}", mpl, f"{narrow}\n{narrow}\n{narrow}", f"All rights reserved.\n{bsd}", apart]
    model = train_licences(made_up_prose(800, 1))
    got = [(r.doc_id, r.paragraph, r.lines, r.family) for r in find_licences(docs(spark, texts), model).collect() if r.confirmed]
    assert sorted(got) == [
        (0, 0, 2, "BSD"), (1, 2, 2, "GPL"), (2, 0, 2, "MPL-2.0"), (3, 0, 5, "BSD"), (3, 5, 5, "BSD"), (3, 10, 5, "BSD"),
        (4, 0, 1, "all rights reserved"), (4, 1, 2, "BSD"),
    ]


def test_odd_rows(spark):
    model = train_licences([])
    texts = ODD_TEXTS + ["a\n\nAll Rights Reserved."]
    got = find_licences(docs(spark, texts, family="clash", paragraph="clash"), model).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got if r.confirmed] == [(len(ODD_TEXTS), 2, "all rights reserved")]
    assert find_licences(docs(spark, []), model).count() == 0


@pytest.fixture(scope="module")
def model():
    return train_licences(made_up_prose(800, 1))


def families(text, model):
    return [(n[2], n[5]) for n in notices(text, model)]


def test_every_wording_is_confirmed_as_its_own_family(model):
    for family, wordings in TEMPLATES.items():
        for wording in wordings:
            assert families(f"A stone by the river.\n{wording}", model) == [(family, True)], wording


def test_related_licences_are_told_apart(model):
    program = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation"
    for kind, family in (("General", "GPL"), ("Lesser General", "LGPL"), ("Affero General", "AGPL")):
        assert families(program.format(kind), model) == [(family, True)]
    assert ("GPL", True) not in families(program.format("Library General"), model)
    assert families("This text is licensed under CC BY-NC-SA 4.0, as are the pictures.", model) == [("CC-BY-NC-SA", True)]
    for other in ("CC BY-XX", "CC BY-NC-XX"):  # made up: no licence of these names
        assert ("CC-BY-NC-SA", True) not in families(f"Licensed under {other} 4.0.", model)


def test_denied_notices_are_none(model):
    assert families("This work is not licensed under the GNU General Public License, version 3.", model) == []
    assert families("The tool was never released under the MIT License.", model) == []
    assert families("It is not large. Released under the MIT License.", model) == [("MIT", True)]


def test_common_words_of_a_notice_do_not_hide_it():
    prose = made_up_prose(600, 3) + ["rights of way reserved for all licensed boats"] * 60 + ["released and reserved rights"] * 60
    assert families("All rights reserved.", train_licences(prose)) == [("all rights reserved", True)]
