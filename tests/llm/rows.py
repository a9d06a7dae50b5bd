"""Small document rows made up for the tests: ordinary prose, copies and odd texts."""

import random

SYLLABLES = ["ta", "ren", "mo", "li", "ster", "an", "ko", "ve", "sun", "dri"]


def prose(seed, n):
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))


# None, blanks, repeats, other scripts, a long word and a long text.
ODD = [None, "", "   \n\t ", "one", "One ONE one", "é" * 40 + " 漢字 ▁ \U0001f600", "x" * 5000, "a\nb\na\n\na", prose(1, 20000),
       "w | x | y | z " * 30]


def documents(spark):
    """(doc_id, text, lang, source) and columns whose names the operators use themselves."""
    near = prose(2, 300)
    texts = ODD + [prose(i, 120) for i in range(10, 40)] + [near, near, near + " end", near.replace("ta", "TA")]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, size long")
