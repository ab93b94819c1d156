import textwrap

from switchboard.llm import licenses


def test_spelling_case_punctuation_and_copyright_lines_do_not_matter(spark, documents):
    changed = licenses.MIT.upper().replace(",", " ;").replace("\n", "  \n ")
    texts = [licenses.MIT, f"MIT License\n\nCopyright (c) 2020 Somebody Invented\n\n{changed}", licenses.MIT + " More.",
             "Licenced under the apache licence -- version 2.0", "Some text.\nReleased under the MIT License.\nMore text.",
             "Released under the MIT License. And more on the same line."]
    rows = {r.doc_id: r for r in licenses.scanned(documents(texts), licenses.known_licences(spark)).collect()}
    assert [rows[i].license_id for i in range(6)] == ["MIT", "MIT", None, "Apache-2.0", None, None]
    assert [rows[i].notices for i in range(3, 6)] == [["Apache-2.0"], ["MIT"], []]


def reflowed(text, width):
    return "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n"))


def test_line_breaks_do_not_matter(spark, documents):
    notice = "Copyright (c) 2020 Somebody Invented"  # made up for the test
    texts = []
    for name, text in licenses.LICENCES:
        texts += [(name, reflowed(text, width)) for width in (40, 60, 70, 72, 76, 80, 100, 10_000)]
        texts += [(name, f"{notice}\n\n{reflowed(text, 66)}"), (name, " ".join(text.split()))]
    texts += [("MIT", " ".join(f"{notice} {licenses.MIT}".split())), ("MIT", f"Copyright Somebody Invented\n\n{licenses.MIT}")]
    rows = licenses.scanned(documents([text for _, text in texts]), licenses.known_licences(spark)).collect()
    assert {r.doc_id: r.license_id for r in rows} == {i: name for i, (name, _) in enumerate(texts)}


def test_long_licences_and_their_notices(spark, documents):
    owner = "Copyright (c) 2019-2024 " + "Somebody Invented and Others, " * 30  # made up for the test
    whole = [(name, t) for name, text in licenses.full_texts() for t in (text, reflowed(text, 66), " ".join(text.split()))]
    gnu = licenses.GNU_NOTICE.format("program", ":", "General Public License", "3")
    notices = [("MIT", "Licensed under the MIT License."), ("Apache-2.0", "# Licensed under the Apache License, Version 2.0"),
               ("MIT", f"{owner} Released under the MIT License."), ("LicenseRef-all-rights-reserved", "All rights reserved."),
               *(("GPL-3.0-or-later", reflowed(gnu, width)) for width in (40, 72, 100, 10_000)), ("MIT", licenses.MIT.replace("\n", " "))]
    texts = [t for _, t in whole] + [f"Some text before.\n\n{t}\n\nSome text after." for _, t in notices]
    rows = {r.doc_id: r for r in licenses.scanned(documents(texts), licenses.known_licences(spark)).collect()}
    assert [rows[i].license_id for i in range(len(whole))] == [name for name, _ in whole]
    # The last one is a whole licence on one line, split into paragraphs by nothing.
    assert [rows[len(whole) + i].notices for i in range(len(notices))] == [[name] for name, _ in notices]


def test_prose_about_licences_is_no_notice(spark, documents):
    texts = ["All rights reserved seats are taken.", "The MIT License is short.", "MIT", "Copyright 2020 Somebody Invented",  # made up
             "She was released under the condition that she stays."]
    rows = licenses.scanned(documents(texts), licenses.known_licences(spark)).collect()
    assert all(r.license_id is None and r.notices == [] for r in rows)


def test_licences_are_told_apart(spark):
    known = licenses.known_licences(spark)
    digests = known.select("license_id", licenses.digest(known.text).alias("d")).distinct().groupBy("d").count()
    assert digests.where("count > 1").count() == 0


def test_odd_texts(spark, documents, odd_texts):
    known = licenses.known_licences(spark)
    rows = licenses.scanned(documents(odd_texts), known).collect()
    assert len(rows) == len(odd_texts) and all(r.license_id is None and r.notices == [] for r in rows)
    assert all(r.text_digest is None for r in rows if r.doc_id in (1, 2, 3))
    assert licenses.scanned(documents([]), known).count() == 0
    assert licenses.scanned(documents(["x"]), known.where("false")).collect()[0].license_id is None
