"""The order of words counts, not only which there are."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.llm import quality_filter


def test_scrambled_text_scores_below_the_original(spark):
    rng = random.Random(3)
    # Made-up sentences in a fixed order, and the same words in any order.
    phrases = ["the old ship left the harbour at dawn", "nobody saw who had closed the gate",
               "rain fell on the empty market all day", "she read the letter twice and smiled"]

    def scrambled(text):
        words = text.split()
        rng.shuffle(words)
        return " ".join(words)

    good = [" ".join(rng.choices(phrases, k=300)) for _ in range(400)]
    rows = [(text, k < 300) for k, text in enumerate(good)] + [(scrambled(text), False) for text in good]
    docs = spark.createDataFrame(rows, "text string, wanted boolean")
    found = quality_filter.resample(docs, F.col("wanted"), rows=600).collect()
    scores = {r["row"].text: r.log_weight for r in found}
    kept = [text in scores for text in good]
    assert all(kept) and len(found) == 600
    assert min(scores[text] for text in good) > max(w for text, w in scores.items() if text not in set(good))
