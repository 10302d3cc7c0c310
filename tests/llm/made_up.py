"""Test data for the corpus tests. All prose, junk text and addresses are synthetic."""

import random

SYLLABLES = {
    "aa": "ka ri to mu se na lo vi pe du".split(),
    "bb": "sch ung ei tz ber öl ach pf ie ß".split(),
    "cc": "ой жи ща лю ны ко вё ра фу де".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00 and\u00a0no-break\u2003em \x85 \x1f space",
    "😀 𝔘𝔫𝔦 ÀÉ İ 中文 ▁ ﬁ",
    "x" * 5_000,
)


def prose(seed, words=80, language="aa"):
    """Generate text with Zipf-distributed words, so seeds give similar but distinct texts."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    tokens = []
    for _ in range(words):
        word = "".join(
            syllables[int(digit)] for digit in str(int(3_000 ** rng.random()))
        )
        tokens.append(word + "." * (rng.random() < 0.08))
    return " ".join(tokens)


def junk(seed, words=80):
    """Generate low-quality text by appending symbols to every word."""
    rng = random.Random(seed)
    return " ".join(word + rng.choice("#$%") * 3 for word in prose(seed, words).split())


def replace_random_words(text, n_replacements, seed):
    """Replace ``n_replacements`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = "".join(rng.choices("qwxyz", k=9))
    return " ".join(words)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
