"""Small document tables with odd rows: null, empty and very long texts, repeated rows and clashing columns."""

import random

WORDS = {
    "en": "the of and to in that with from harbour window letter winter morning garden market".split(),
    "fr": "le la les des une où fenêtre été forêt marché matin lettre après déjà chez".split(),
    "de": "der die das und nicht für über straße fenster brief morgen garten markt schön jahr".split(),
}
SCHEMA = "doc_id long, text string, lang string, kept string, bucket string"


def sentence(lang: str, n: int, seed: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "", ",", "."]) for _ in range(n))


def rows() -> list[tuple]:
    """Texts made up for the tests; the columns ``kept`` and ``bucket`` clash with names used inside the library."""
    found = [(k, sentence(lang, 80 + k % 7, k), lang, "x", None) for k, lang in enumerate(["en", "fr", "de"] * 30)]
    found += [(200, None, "en", None, None), (201, "", "fr", None, None), (202, " \n\t ", None, None, None), (203, "12 %% 34", "de", None, "b")]
    found += [(204, sentence("en", 30_000, 1), "en", None, None), (205, "漢字 かな 漢字", None, None, None), (206, "one two", "en", None, None)]
    return found + [(210 + k, found[4][1], "fr", "copy", None) for k in range(3)]


def documents(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
