from random import Random

from tests.llm.corpora import make_documents, random_words
from vectormill.llm import line_dedup
from vectormill.llm.spreading import map_tiles_in_waves


def test_dense_length_ranges_use_narrow_buckets_without_missing_matches(
    spark, monkeypatch
):
    probe_load_ratios = []

    def map_tiles_spy(df, max_load, *args):
        bucket_loads = df.filter("probe").groupBy("group").sum("load").collect()
        probe_load_ratios.extend(load / max_load for _, load in bucket_loads)
        return map_tiles_in_waves(df, max_load, *args)

    monkeypatch.setattr(line_dedup, "map_tiles_in_waves", map_tiles_spy)
    # Synthetic lines of varying length, each with a copy truncated by 20%.
    rng = Random(0)
    lines = ["".join(random_words(rng, length))[:length] for length in range(200, 260)]
    texts = [f"{line}\n{line[: len(line) - len(line) // 5]}" for line in lines]
    actual = line_dedup.dedup_lines(
        make_documents(spark, enumerate(texts)), max_group_load=1000
    )
    assert [row.text for row in sorted(actual.collect())] == lines
    assert max(probe_load_ratios) <= 1
