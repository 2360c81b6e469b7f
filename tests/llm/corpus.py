"""Small made-up corpora and plain versions of what the operators compute."""

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, taken string, size int, _part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def prose(seed, n):
    rnd = random.Random(seed)
    syllables = "ta ri mo ken sul ber an do li ve ro ha gim pel os tu".split()
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(n))


def odd_texts():
    return [None, "", " \n\t ", "one", "Two words", "a b a b a b a b", "é ü 🙂　x y z", "x" * 5000, prose(1, 9000), prose(2, 60), prose(2, 60)]


def odd_documents(spark):
    """Odd texts, null sources, a repeated row, and columns named like those the operators make."""
    rows = [(i, t, None, None if i % 4 == 0 else f"s{i % 3}", "own", i, 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def components(texts, percent=75):
    """Number of shingles and lowest linked id of each document, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        w = words((text or "").translate(FOLD))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if lowest[b] < lowest[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    lowest[a], changed = lowest[b], True
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def repeated_words(text):
    w = words(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    counts = Counter(windows)
    return len({i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)})
