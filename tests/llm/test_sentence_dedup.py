"""Test sentence deduplication against a brute-force search over passages of consecutive sentences."""

import random
from collections import Counter

from pyspark.sql import functions as F

from kilocast.llm import plans
from kilocast.llm.sentence_dedup import (
    PassageRule,
    remove_repeated_sentences,
    split_sentences,
)
from kilocast.sources.tables import read_table
from tests.llm import corpus


def reference_sentence_dedup(rows, rule, max_sentences=25):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        sentences, removed_indices = split_sentences(text), set()
        words = [tuple(sentence.casefold().split()) for sentence in sentences]
        for start in range(len(words)):
            for end in range(start + 1, min(start + max_sentences, len(words)) + 1):
                passage = tuple(words[start:end])
                word_count = sum(map(len, passage))
                if word_count >= rule.words_alone or (
                    len(passage) >= rule.sentences and word_count >= rule.words
                ):
                    removed_indices.update(range(start, end) if passage in seen else ())
                    seen.add(passage)
        deduplicated_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results[doc_id] = (deduplicated_text, len(removed_indices))
    return results


def collect_results(df):
    return {row.doc_id: (row.text, row.n_removed) for row in df.collect()}


def test_split_sentences_is_lossless():
    sentences = ["\n  One.  ", 'He said "two!" ', "3.5 is three\n\n", "四。", "five"]
    assert split_sentences("".join(sentences)) == sentences


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    sentences = [
        corpus.generate_text(n, length) + "."
        for n, length in enumerate([1, 1, 2, 4, 6, 9, 14])
    ]
    rows = [
        (n, " ".join(rng.choices(sentences, k=rng.randrange(12)))) for n in range(150)
    ]
    rule = PassageRule(sentences=3, words=8, words_alone=20)
    actual = collect_results(
        remove_repeated_sentences(
            corpus.create_documents_df(spark, rows, partitions=5), rule
        )
    )
    assert actual == reference_sentence_dedup(rows, rule)
    assert 20 < sum(count > 0 for _, count in actual.values()) < 130


def test_deduplicates_shared_passage_and_keeps_short_common_phrases(spark):
    passage = " ".join(corpus.generate_text(-n, 14) + "." for n in range(1, 5)) + "\n"
    contexts = [
        (
            f"Yes. No. Well. {corpus.generate_text(n, 9)}.\n",
            corpus.generate_text(1000 + n, 9),
        )
        for n in range(90)
    ]
    texts = [
        passage.replace(" ", " " * (1 + n % 2)).join(context)
        for n, context in enumerate(contexts)
    ]
    actual = collect_results(
        remove_repeated_sentences(corpus.create_documents_df(spark, texts))
    )
    assert actual == {
        0: (texts[0], 0),
        **{n: ("".join(contexts[n]), 4) for n in range(1, 90)},
    }


def test_passages_without_spaces_are_measured_in_characters(spark):
    # These passages are synthetic test data.
    passages = [
        ("今天早上市场里的苹果很便宜。我们买了三公斤带回家！晚上大家一起做了果酱。", 3),
        ("けさはりんごが安かった。三キロ買って帰った。夜にジャムを作った。", 3),
        (
            "因为山下那条通往港口的旧路被大雨冲断了，所以商人们只好绕过整片森林去送货。",
            1,
        ),
        (
            "เช้านี้แอปเปิลที่ตลาดราคาถูกมาก\nเราซื้อกลับบ้านมาสามกิโลกรัม\nตอนเย็นทุกคนช่วยกันทำแยมผลไม้\n",
            3,
        ),
    ]
    texts = [f"Own {n}.\n{passages[n // 2][0]}End {n}." for n in range(8)]
    texts += ["是。不是。好的，谢谢！"] * 2
    actual = collect_results(
        remove_repeated_sentences(corpus.create_documents_df(spark, texts))
    )
    deduplicated = {
        n: (f"Own {n}.\nEnd {n}.", passages[n // 2][1]) for n in (1, 3, 5, 7)
    }
    assert actual == {n: (text, 0) for n, text in enumerate(texts)} | deduplicated


def test_handles_edge_case_rows(spark):
    text = corpus.generate_text(0, 40)
    long_text = " ".join(corpus.generate_text(n, 9) + "." for n in range(1, 20_001))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, text.title()),
        (None, text),
    ]
    rows += [(6, long_text), (7, long_text), (7, "Short.")]
    for partitions in (1, 4):
        docs_df = corpus.with_clashing_columns(
            corpus.create_documents_df(spark, rows, partitions)
        )
        actual = remove_repeated_sentences(
            docs_df.withColumn("n_removed", F.lit("?"))
        ).collect()
        assert corpus.conflicting_columns_preserved(actual)
        assert corpus.to_multiset(actual, "doc_id", "text", "n_removed") == Counter(
            [(*row, 0) for row in (*rows[:5], (6, long_text), (7, "Short."))]
            + [(5, "", 1), (None, "", 1), (7, "", 20_000)]
        )
    assert (
        remove_repeated_sentences(corpus.create_documents_df(spark, [])).collect() == []
    )


def test_plan_matches_reference_on_sample_documents(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert collect_results(
        plans.repeated_sentences(spark, small_dir)
    ) == reference_sentence_dedup(rows, PassageRule())
