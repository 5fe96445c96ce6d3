"""Licence notices that were edited, repeated or cut, and benchmark items of a few words.

All texts are made up for the tests but for the wording of public licences.
"""

import random
import re

from fundmart.llm.decontamination import find_benchmark_items
from fundmart.llm.license_scan import NOTICES, PHRASES, notice_words, scan_licences

ISC = next(text for label, text, _ in NOTICES if label == "isc")


def scan(spark, texts, **options):
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **options)
    return {r.doc_id: r for r in found.collect()}


def test_phrases_equal_a_plain_search_of_random_texts(spark):
    draw = random.Random(11)
    vocabulary = ["cc", "by", "BY", "General", "public", "license", "all", "rights", "Reserved", "é", "x1"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", "-", ".\n", " "]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    for i, row in scan(spark, texts).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[i].lower())
        places = {label: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for label, p in PHRASES.items()}
        every = sorted(k for found in places.values() for k in found)
        expected = (len(words), len(every), every[0] if every else None, every[-1] if every else None, ",".join(sorted(p for p in places if places[p])))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected, texts[i]


def test_every_notice_is_found_and_none_in_its_shuffled_words(spark):
    draw = random.Random(3)
    mixed = [" ".join(draw.sample(words := notice_words(text), len(words))) + " " + key for _, text, key in NOTICES]
    found = scan(spark, [f"intro {text} outro" for _, text, _ in NOTICES] + mixed)
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i].labels.split(",")
        if len(notice_words(NOTICES[i][1])) > 12:
            assert label not in found[len(NOTICES) + i].labels.split(",")


def test_edited_repeated_and_cut_notices(spark):
    edited = ISC.replace("copy", "clone").replace("appear", "stand")
    halved = ISC[: len(ISC) // 2]
    unkeyed = ISC.replace("without fee", "without charge")
    other = ("house", "these words are the house rules of a made up company", "house rules")
    texts = [edited, halved, unkeyed, (ISC + "\n") * 500, ISC + " " + other[1]]
    found = scan(spark, texts + texts[:1], notices=(*NOTICES, other))
    assert [found[i].labels for i in range(6)] == ["isc", "", "", "isc", "house,isc", "isc"]
    assert 0.8 <= found[0].score < 1.0 and found[3].score > 0.999


def test_short_benchmark_items_are_found_as_word_runs(spark):
    texts = ["so: Blue whale? yes, blue WHALE", "blue", "whale blue", None, "", "the answer is forty two of course", "Forty Two", "blue whale"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue whale"), (2, "Answer is forty two"), (3, "forty-two"), (4, None), (5, "?")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in find_benchmark_items(documents, items).collect())
    assert found == [(0, 1, 1, 1.0), (5, 2, 1, 1.0), (5, 3, 3, 1.0), (6, 3, 0, 1.0), (7, 1, 0, 1.0)]
    assert find_benchmark_items(documents.limit(0), items).count() == 0
