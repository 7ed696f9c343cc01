"""Small invented corpora for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string"


def words(n, seed):
    """``n`` invented words."""
    r = random.Random(seed)
    return ["".join(r.choice("abdeilmnorstu") for _ in range(r.randint(2, 9))) for _ in range(n)]


def sentence(n, seed):
    return " ".join(words(n, seed))


def odd_rows():
    """Nulls, blanks, repeats, ties, a very long text and near copies."""
    base = words(120, 1)
    near = base[:60] + ["changed"] + base[61:]
    far = [w if i % 3 else "x" + w for i, w in enumerate(base)]
    return [
        (1, " ".join(base), "en"),
        (2, " ".join(near), "en"),
        (3, " ".join(far), None),
        (4, None, "en"),
        (5, "", "en"),
        (6, " \n\t ", "en"),
        (7, " ".join(base), "en"),
        (7, " ".join(base), "en"),
        (None, "without a number", "en"),
        (8, "two words", "en"),
        (9, "Two  words", "en"),
        (10, sentence(20_000, 2), "en"),
        (11, "é ñ 中文 it's 'quoted' 123 \U0001f600\n\n  end ", "es"),
    ]
