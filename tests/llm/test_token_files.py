import random

import numpy as np
import pytest

from switchboard.llm import token_files

END = 9


@pytest.mark.parametrize("width", [2, 4])
def test_documents_across_blocks(spark, tmp_path, width):
    draw = random.Random(width)
    expected, files = set(), []
    for number, ending in enumerate([True, False, True, True]):
        lengths = [draw.choice([0, 0, 1, 2, 3, 7, 8, 9, 40]) for _ in range(50)] if number < 3 else []
        lengths[-1:] = [5] if lengths else []
        ids, path = [], f"{tmp_path}/{number}.bin"
        for i, n in enumerate(lengths):
            expected.add((path, i, len(ids), n))
            ids += [*draw.choices(range(END), k=n), *([END] if ending or i < len(lengths) - 1 else [])]
        np.array(ids, dtype=f"<u{width}").tofile(path)
        files.append((path, len(ids) * width))
    table = spark.createDataFrame([*files, files[0], (None, 4)], "path string, bytes bigint")
    for block in (1, 8, 1000):
        assert {tuple(r) for r in token_files.document_tokens(table, END, width, block).collect()} == expected
    assert token_files.document_tokens(table.where("false"), END).count() == 0
