import random
import string

from pyspark.sql import functions as F

from switchboard.llm import lines

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute(rows, least_chars=20, least_docs=3):
    """What stays of each row, line by line."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        own = -1 if doc_id is None else doc_id
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders.get(key(x), ())) < least_docs or max(holders[key(x)]) == own]
        found.append((own, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(found)


def found(docs, **options):
    rows = lines.without_repeated_lines(docs, **options).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows)


def test_lines_stay_as_line_by_line(documents):
    draw = random.Random(4)
    pool = [f"shared line number {i} with Some Words" for i in range(40)] + ["short", "", " \t", "ÉÀ accents in A LONG line"]
    spell = [str.upper, str.lower, lambda x: f"\t {x} \r", lambda x: x]
    rows = [(i, "\n".join(draw.choice(spell)(draw.choice(pool)) if draw.random() < 0.6 else f"only in {i}, {draw.random()}"
                          for _ in range(draw.randint(1, 12)))) for i in range(150)]
    assert found(documents(rows)) == brute(rows)
    assert found(documents(rows), least_chars=5, least_docs=2) == brute(rows, 5, 2)


def test_odd_rows(documents, odd_texts):
    common = "this line stands in many documents"
    rows = [*odd_texts, (None, common), (20, f"{common}\nown"), (20, f"{common}\nown"), (20, f"other\n{common}"),
            (21, f"{common}\n{common}"), (-7, common), (22, f"a\n{common}\n"), (22, common)]
    assert found(documents(rows)) == brute(rows)
    assert lines.without_repeated_lines(documents([])).count() == 0


def test_new_lines_are_told_from_known_ones_over_all_levels(spark):
    runs = lines.LineRuns(spark, fan=2)
    for batch in range(7):
        rows = spark.range(batch * 10, batch * 10 + 25).select((100 - batch + F.col("id") * 0).alias("doc_id"), F.col("id").alias("high"), F.lit(1).cast("bigint").alias("low"))
        runs.add(rows)
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    keepers = sorted((r.high, r.keeper) for run in runs.runs() for r in run.collect())
    assert keepers == [(i, 100 - max(0, (i - 15) // 10)) for i in range(85)]


def test_plan_has_no_python(documents):
    plan = lines.without_repeated_lines(documents([(1, "a"), (2, "b")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
