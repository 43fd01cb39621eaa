from stockpulse.llm.licences import background_sample, find_licences, train
from tests.llm.rows import ODD, documents, sentence


def test_finds_notices_and_nothing_else(spark):
    plain = [sentence(i, 40) + "\n" + sentence(i + 500, 20) for i in range(60)]
    model = train(spark, background_sample(documents(spark, plain)))
    notices = [
        (f"{plain[0]}\nLicensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("SPDX-License-Identifier: MIT\n" + plain[1], "MIT"),
        (f"{plain[2]}\nReleased under the BSD 3-Clause License. {plain[3]}", "BSD"),
        ("x\ny\nThis work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA"),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "GPL"),
        ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL"),
    ]
    others = ["Her driving license was valid.", "All rights reserved.", "He studied at MIT.", "The apache landed under the bridge."]
    odd = [*ODD, sentence(9, 50_000)]
    texts = [t for t, _ in notices] + others + plain + odd
    docs = documents(spark, texts).selectExpr("*", "'x' as paragraph", "'y' as family", "'z' as f")
    got = find_licences(docs, "doc_id", model).collect()
    assert {(r.doc_id, r.family) for r in got} == {(i, family) for i, (_, family) in enumerate(notices)}
    assert {r.doc_id: r.paragraph for r in got}[3] == 2 and all(0.5 <= r.probability <= 1 for r in got)
    assert find_licences(docs.limit(0), "doc_id", model).count() == 0


def test_trains_without_background(spark):
    model = train(spark, background_sample(documents(spark, ODD)))
    docs = documents(spark, ["Released under the MIT License."] * 2, ids=[None, 1])
    assert [r.family for r in find_licences(docs, "doc_id", model).collect()] == ["MIT", "MIT"]


def test_finds_wrapped_notices_and_titles(spark):
    plain = [sentence(i, 40) for i in range(60)]
    model = train(spark, background_sample(documents(spark, plain)))
    texts = [
        ("""# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""", "GPL"),
        (""" * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:""", "BSD"),
        ("""Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction""", "MIT"),
        ("""This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation""", "LGPL"),
        ("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("BSD 3-Clause License", "BSD"),
        ("SPDX-License-Identifier: GPL-2.0-only", "GPL"),
    ]
    docs = documents(spark, [f"{plain[i]}\n{t}\n\n{plain[i + 20]}" for i, (t, _) in enumerate(texts)] + ["She got a license.\nHe studied at MIT."])
    got = [(r.doc_id, r.paragraph, r.family) for r in find_licences(docs, "doc_id", model).collect()]
    assert sorted(got) == [(i, 1, family) for i, (_, family) in enumerate(texts)]
