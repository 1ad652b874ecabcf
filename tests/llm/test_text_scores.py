"""Word rules against a plain reading of their definitions; perplexity and two-sided scores on noise and usual text."""

import math
import random
import re
from collections import Counter

import numpy as np
from samples import documents, rows
from tokenizers import Tokenizer

from shelfwise.llm import pseudo_likelihood
from shelfwise.llm.tokens import read_vocabulary


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_usual_text_is_likelier_than_noise_and_sums_match_the_network(spark):
    docs = documents(spark, rows()[:40] + [(300, "".join(random.Random(1).choices("qzxjvkwpb 7#", k=600)), "en", None, None), (301, "", None, None, None), (302, None, None, None, None)])
    found = {r.doc_id: r for r in pseudo_likelihood.score_documents(docs).collect()}
    assert found[300].mean_log_likelihood < min(found[k].mean_log_likelihood for k in range(40))
    assert (found[301].n_symbols, found[301].log_likelihood, found[302].mean_log_likelihood) == (0, 0, None)

    texts = pseudo_likelihood.encoded(documents(spark, [*rows()[:5], (400, "the market", "en", None, None)]), read_vocabulary(pseudo_likelihood.VOCABULARY))
    network = pseudo_likelihood.fit(texts)
    ids = Tokenizer.from_str(read_vocabulary(pseudo_likelihood.VOCABULARY)).encode("the market", add_special_tokens=False).ids
    line, expected = [50256, 50256, *ids, 50256, 50256], 0
    for k, token in enumerate(ids, 2):
        hidden = np.tanh(sum(network.embedding[line[k + d]] * network.sides[2 + d] for d in (-2, -1, 1, 2)))
        chances = np.ones(1)
        for weights in (network.level0, network.level1, network.level2):
            branches = np.exp(weights @ np.append(hidden, 1).astype(float))
            chances = (chances[:, None] * branches / branches.sum(1, keepdims=True)).ravel()
        assert math.isclose(chances.sum(), 1, rel_tol=1e-6)
        expected += math.log(chances[token])
    scored = {r.doc_id: r for r in pseudo_likelihood.score(texts, network).collect()}[400]
    assert scored.n_symbols == len(ids) and math.isclose(scored.log_likelihood, expected, rel_tol=1e-3)


def test_letters_of_other_scripts_and_digits_count(spark):
    words, pick = "рынок утро письмо гавань зима окно сад год 1984 2001".split(), random.Random(4)
    data = [(k, " ".join(pick.choices(words, k=60)), "ru", None, None) for k in range(80)]
    swapped = str.maketrans("рыноктписьмгавзд1980", "ыронткипьсмгавдз0891")
    data += [(100 + k, data[k][1].translate(swapped), "ru", None, None) for k in range(3)]
    found = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(documents(spark, data)).collect()}
    assert max(found[100 + k] for k in range(3)) < min(found[k] for k in range(80)) - 0.5
