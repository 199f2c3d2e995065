from __future__ import annotations

import random
from itertools import combinations, product

import duckdb
import regex
from pyspark.sql import functions as F

from statmart.llm import lines
from statmart.llm.lines import deduplicate_lines, compute_line_signatures
from tests.frames import row_multiset, create_df, explain_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    random_text,
    smallest_reachable,
    vocabulary,
)


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def is_similar(left, right):
    a, b = normalise_line(left), normalise_line(right)
    max_length = max(len(a), len(b))
    if 5 * abs(len(a) - len(b)) > max_length:
        return False
    return (
        5 * duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0]
        <= max_length
    )


def replace_words(rng, words, line, count):
    tokens = line.split()
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = rng.choice(words)
    return " ".join(tokens)


def measure_recall(spark, cases):
    """Return the fraction of near-duplicate variants removed for each list of (line, variant) pairs."""
    cases = [[pair for pair in pairs if is_similar(*pair)] for pairs in cases]
    texts = [
        "\n".join(pair[side] for pair in pairs) for side in (0, 1) for pairs in cases
    ]
    removed_counts = dict(
        deduplicate_lines(create_documents_df(spark, enumerate(texts)))[
            "doc_id", "n_lines_removed"
        ].collect()
    )
    return [
        removed_counts[len(cases) + index] / len(pairs)
        for index, pairs in enumerate(cases)
    ]


def test_simhash_bits_are_majority_vote_of_sampled_features(spark):
    counts = [1, 2, 7, 300, 200_000]
    blocks = range(lines.SIMHASH_BLOCKS)
    words = [f"w{number}" for number in range(max(counts))]
    features_df = spark.range(len(words)).selectExpr(
        "xxhash64('w' || id) & -16 | length('w' || id) AS feature"
    )
    hashes = (
        features_df.select(*(F.xxhash64("feature", F.lit(salt)) for salt in blocks))
        .toPandas()
        .to_numpy()
    )
    sampling_keys = (hashes >> 33 & 2**31 - 1) // [[len(word)] for word in words]
    padding_hashes = (
        spark.range(1).select(*(F.xxhash64(F.lit(slot)) for slot in range(4))).first()
    )
    docs_df = create_documents_df(
        spark, [(count, "W0, " + " ".join(words[:count])) for count in counts]
    )
    signatures = {
        row.doc.id: row.simhash for row in compute_line_signatures(docs_df).collect()
    }
    for count, block in product(counts, blocks):
        sampled_indices = sorted(
            sampling_keys[:count, block].argsort(kind="stable")[:4]
        )
        slot_hashes = [
            *(int(hashes[index, slot]) for slot, index in enumerate(sampled_indices)),
            *padding_hashes[len(sampled_indices) :],
        ]
        expected = sum(
            (sum(slot_hash >> bit & 1 for slot_hash in slot_hashes) > 2) << bit
            for bit in range(64)
        )
        assert signatures[count][block] % 2**64 == expected


def test_detects_near_duplicates_with_up_to_20_percent_of_words_replaced(spark):
    rng = random.Random(14)
    words = vocabulary(14, 5000)
    cases = []
    for length, fraction in product([20, 50, 150], [0.05, 0.1, 0.2]):
        originals = [random_text(rng, words, length) for _ in range(100)]
        cases.append(
            [
                (line, replace_words(rng, words, line, round(fraction * length)))
                for line in originals
            ]
        )
    repetitive_lines = [
        f"tra{number} " * 30 + f"lala{number} " * 30 for number in range(111, 999, 111)
    ]
    cases.append(
        [(line, replace_words(rng, words, line, 8)) for line in repetitive_lines]
    )
    assert min(measure_recall(spark, cases)) >= 0.97


def test_detects_short_near_duplicates_with_typo_or_replaced_word(spark):
    rng = random.Random(15)
    words = vocabulary(15, 5000, "bar den kil lom mus rat sev tip vox zug qua wy")
    cases = [
        [
            ("copyright 2023", "Copyright 2024"),
            ("hello", "hallo"),
            ("版权所有请勿转载", "版权所有请勿转发"),
        ]
    ]
    for length in range(3, 12):
        originals = [
            f"{random_text(rng, words, length - 1)} {rng.randrange(10**5, 10**6)}"
            for _ in range(80)
        ]
        # Inject synthetic typos.
        typos = ((line, rng.randrange(len(line))) for line in originals[:40])
        cases.append(
            [(line, f"{line[:index]}j{line[index + 1 :]}") for line, index in typos]
        )
        cases.append(
            [(line, replace_words(rng, words, line, 1)) for line in originals[40:]]
        )
    assert set(measure_recall(spark, cases)) == {1}


def test_detects_single_word_variants_of_all_long_and_most_short_lines(spark):
    rng = random.Random(11)
    words = [f"w{number}" for number in range(10_000, 40_000)]
    lengths = [12, 20, 40, 60]
    originals = []
    variants = []
    for length in lengths:
        original_lines = [random_text(rng, words, length) for _ in range(200)]
        originals.append((-length, "\n".join(original_lines)))
        edited_lines = (
            line.replace(rng.choice(line.split()), rng.choice(words))
            for line in original_lines
        )
        variants.append((length, "\n".join(edited_lines)))
    removed_counts = dict(
        deduplicate_lines(create_documents_df(spark, originals + variants))[
            "doc_id", "n_lines_removed"
        ].collect()
    )
    assert [removed_counts[-length] for length in lengths] == [0, 0, 0, 0]
    assert (
        removed_counts[60] == removed_counts[40] == 200
        and removed_counts[20] >= 180
        and removed_counts[12] >= 90
    )


def test_keeps_first_line_of_each_brute_force_component(spark):
    rng = random.Random(10)
    words = vocabulary(10, 3000)
    originals = [random_text(rng, words, rng.choice([4, 25, 60])) for _ in range(12)]
    input_lines = [
        apply_random_edits(rng, line, rng.randrange(4))
        for line in originals
        for _ in range(8)
    ]
    # Lines with the same words in a different order are not near-duplicates.
    input_lines += [
        apply_random_edits(rng, " ".join(reversed(line.split())), rng.randrange(2))
        for line in originals
        for _ in range(3)
    ]
    chain_text = random_text(rng, words, 60)
    input_lines += (
        [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
        + [originals[0].upper() + "!"] * 20
        + ["", "---"] * 3
    )
    rng.shuffle(input_lines)
    lines_by_doc = {doc_id: input_lines[doc_id::30] for doc_id in range(30)}
    docs_df = create_documents_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )

    lines_by_position = {
        (doc_id, index): line
        for doc_id, doc_lines in lines_by_doc.items()
        for index, line in enumerate(doc_lines)
        if normalise_line(line)
    }
    edges = (
        (left, right)
        for left, right in combinations(lines_by_position, 2)
        if is_similar(lines_by_position[left], lines_by_position[right])
    )
    roots = smallest_reachable(lines_by_position, edges)
    expected = []
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = [
            line
            for index, line in enumerate(doc_lines)
            if roots.get((doc_id, index), (doc_id, index)) == (doc_id, index)
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    assert (
        len(set(roots.values()))
        < len({normalise_line(line) for line in input_lines}) / 2
    )
    assert row_multiset(deduplicate_lines(docs_df)) == row_multiset(expected)


def test_edit_distance_bounds_do_not_change_similarity_result(spark):
    rng, words = random.Random(13), vocabulary(13, 40)
    texts = [random_text(rng, words, rng.choice([1, 3, 10, 80])) for _ in range(600)]
    pairs_df = create_df(
        spark,
        "one string, other string",
        [(text, apply_random_edits(rng, text, rng.randrange(25))) for text in texts],
    )
    left, right = F.col("one"), F.col("other")
    max_length = F.greatest(F.length(left), F.length(right))
    upper_bound_col = lines._edit_distance_upper_bound(left, right)
    is_match_col = lines._is_similar(left, right, 0.8)
    rows = pairs_df.select(
        F.levenshtein(left, right), max_length, upper_bound_col, is_match_col
    ).collect()
    assert {row[3] for row in rows} == {True, False}
    assert all(
        upper_bound >= distance and is_match == (5 * distance <= length)
        for distance, length, upper_bound, is_match in rows
    )
    lower_bound_col = lines._edit_distance_lower_bound(
        lines._char_histogram(left), lines._char_histogram(right)
    )
    rows = pairs_df.select(lower_bound_col, F.levenshtein(left, right)).collect()
    assert all(lower_bound <= distance for lower_bound, distance in rows) and any(
        lower_bound == distance > 0 for lower_bound, distance in rows
    )


def test_edit_distance_upper_bound_counts_replaced_words_once(spark):
    rows = [
        ("one two three four", "one two three four", 0),
        ("one two three four", "one six three four", 4),
        ("one two three four", "seven two three eleven", 13),
        ("one two three four", "one four", 10),
        ("one four", "one 中文 four", 3),
    ]
    pairs_df = create_df(spark, "one string, other string, expected int", rows)
    assert row_multiset(
        pairs_df.select(
            "one",
            "other",
            lines._edit_distance_upper_bound(F.col("one"), F.col("other")),
        )
    ) == row_multiset(rows)


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, monkeypatch):
    plans, original_stored = [], lines.stored
    monkeypatch.setattr(
        lines,
        "stored",
        lambda df: plans.append(explain_plan(df)) or original_stored(df),
    )
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (9100, "SOLO.\r\n\nnew\nNew\n")]
    ).withColumn("surplus", F.lit("mine"))
    result_df = deduplicate_lines(docs_df.withColumn("n_lines", F.lit("replaced")))
    expected = [(*row, "mine", 0) for row in EDGE_CASE_ROWS] + [
        (9100, "\nnew\n", "mine", 2)
    ]
    assert row_multiset(result_df.drop("n_lines")) == row_multiset(expected)
    assert not regex.search(
        "Python|Pandas|InArrow", "".join([*plans, explain_plan(result_df)])
    )


def test_duplicate_rows_produce_one_signature(spark):
    single_row_df = create_documents_df(
        spark, [(None, random_text(random.Random(12), vocabulary(12, 3000), 60))]
    )
    duplicated_df = single_row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    assert (
        compute_line_signatures(duplicated_df).collect()
        == compute_line_signatures(single_row_df).collect()
    )


def test_feature_sampling_selects_bottom_k_at_every_length_without_lambda_sort(spark):
    words = F.expr("transform(sequence(1, id), number -> 'w' || number * id)")
    features_df = spark.range(1, 200, numPartitions=1).select(
        lines._hash_features(words), F.lit(5).alias("block")
    )
    sampling_keys_col = F.expr(
        "transform(features, one -> shiftrightunsigned(xxhash64(one, block), 33) div (one & 15))"
    )
    sampled_df = lines._with_sampled_features(features_df)
    for sampled_indices, sampling_keys in sampled_df.select(
        "places", sampling_keys_col
    ).collect():
        expected_indices = sorted(
            range(len(sampling_keys)), key=sampling_keys.__getitem__
        )[:4]
        assert [
            index for index in sampled_indices if index < len(sampling_keys)
        ] == sorted(expected_indices)
    assert "sort_array(transform(" not in explain_plan(sampled_df)


def test_feature_sampling_uses_whole_stage_codegen_within_jit_limit(spark, capsys):
    features_df = spark.range(1, 200).selectExpr("sequence(1, 16 * id, 16) AS features")
    lines._compute_simhash_blocks(features_df, range(lines.SIMHASH_BLOCKS)).explain(
        "codegen"
    )
    generated_code = capsys.readouterr().out
    assert generated_code.count("XXH64.hashInt") >= lines._COMPILED_FEATURES
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert all(
        0 < int(size) < 8000
        for size in regex.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)
    )


def test_repetitive_lines_are_bucketed_without_extra_scan(spark):
    input_lines = [
        "la di " * 20 + "one",
        "di la " * 20 + "two",
        random_text(random.Random(22), vocabulary(22, 3000), 41),
    ]
    lines_df = create_df(
        spark, "line long, text string", enumerate(input_lines)
    ).withColumn("length", F.length("text"))
    bucket_dfs = lines._build_bucket_entries(lines.stored(lines_df))
    expected_bucket = spark.sql(
        "SELECT xxhash64(sort_array(array(xxhash64('la'), xxhash64('di'))))"
    ).first()[0]
    assert sorted(
        row.line for row in bucket_dfs[0].collect() if row.bucket == expected_bucket
    ) == [0, 1]
    assert explain_plan(bucket_dfs[0]).count("ReadSchema") == 1


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    rng = random.Random(16)
    words = vocabulary(16, 40, "ba dé ki ß 中 mu")
    parts = [
        [random_text(rng, words, rng.choice([0, 2, 9, 30])) for _ in range(4)]
        for _ in range(300)
    ]
    pairs_df = create_df(
        spark,
        "one string, other string",
        [(prefix + a + suffix, prefix + b + suffix) for prefix, a, b, suffix in parts],
    )
    left, right = F.col("one"), F.col("other")
    rows = pairs_df.select(
        lines._edit_distance(left, right, F.lit(60)), F.levenshtein(left, right)
    ).collect()
    assert all(
        actual == (expected if expected <= 60 else -1) for actual, expected in rows
    )


def test_clusters_sharing_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = lines._LinePairComparator.links

    def spy_links(comparator, pairs_df, *groups):
        pair_counts.append(pairs_df.select("line", "other_line").distinct().count())
        return original_links(comparator, pairs_df, *groups)

    monkeypatch.setattr(lines._LinePairComparator, "links", spy_links)
    rng = random.Random(17)
    words = vocabulary(17, 3000)
    # Both originals have the same distinct words in the same order, so their SimHashes collide, but they are not near-duplicates.
    prefix = random_text(rng, words, 30)
    originals = [f"{prefix} {random_text(rng, prefix.split(), 50)}" for _ in range(2)]
    texts = [apply_random_edits(rng, line, 1) for _ in range(300) for line in originals]
    deduplicated_df = deduplicate_lines(
        create_documents_df(spark, enumerate(texts))
    ).where("text != ''")
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset([(0,), (1,)])
    assert sum(pair_counts) < 10 * len(texts)


def test_grouping_at_cluster_boundary_matches_brute_force(spark):
    rng = random.Random(18)
    words = vocabulary(18, 3000)
    original = random_text(rng, words, 30)
    input_lines = [
        apply_random_edits(rng, original, rng.randrange(6)) for _ in range(40)
    ]
    input_lines = sorted(
        {
            *input_lines,
            *(
                apply_random_edits(rng, line, rng.randrange(6, 14))
                for line in input_lines
            ),
        }
    )
    lines_df = (
        create_df(spark, "line long, text string", enumerate(input_lines))
        .withColumn("length", F.length("text"))
        .coalesce(1)
    )
    groups_df = lines._group_near_duplicates(
        lines_df.selectExpr("line", "length", "1L AS bucket"), lines_df, 0.8
    )

    max_length = F.greatest("a.length", "b.length")
    edges_df = lines_df.alias("a").join(
        lines_df.alias("b"), 5 * F.levenshtein("a.text", "b.text") <= max_length
    )
    roots = smallest_reachable(
        range(len(input_lines)), edges_df.select("a.line", "b.line").collect()
    )
    assert 1 < len(set(roots.values())) < 40
    assert row_multiset(groups_df) == row_multiset(
        (line_id, root) for line_id, root in roots.items() if line_id != root
    )


def test_grouping_with_shared_passage_matches_brute_force_without_enumerating_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_links = lines._LinePairComparator.links
    monkeypatch.setattr(
        lines._LinePairComparator,
        "links",
        lambda *args: pair_counts.append(args[1].count()) or original_links(*args),
    )
    rng = random.Random(19)
    words = vocabulary(19, 3000)
    passage = random_text(rng, words, 8)
    input_lines = [
        f"{random_text(rng, words, rng.randrange(2, 20))} {passage}" for _ in range(500)
    ]
    input_lines = sorted(
        {
            *input_lines,
            *(
                apply_random_edits(rng, line, rng.randrange(1, 6))
                for line in input_lines[:150]
            ),
        }
    )
    buckets = [rng.sample(range(4), rng.randint(1, 3)) for _ in input_lines]
    lines_df = (
        create_df(spark, "line long, text string", enumerate(input_lines))
        .withColumn("length", F.length("text"))
        .coalesce(1)
    )
    entries = [
        (line_id, len(input_lines[line_id]), bucket)
        for line_id, line_buckets in enumerate(buckets)
        for bucket in line_buckets
    ]
    groups_df = lines._group_near_duplicates(
        create_df(spark, "line long, length int, bucket long", entries), lines_df, 0.8
    )

    similar_pairs = duckdb.execute(
        """WITH texts AS (SELECT unnest($1) AS text, generate_subscripts($1, 1) - 1 AS line)
        SELECT a.line, b.line FROM texts a JOIN texts b ON a.line < b.line
        WHERE 5 * levenshtein(a.text, b.text) <= greatest(length(a.text), length(b.text))""",
        [input_lines],
    ).fetchall()
    roots = smallest_reachable(
        range(len(input_lines)),
        ((a, b) for a, b in similar_pairs if set(buckets[a]) & set(buckets[b])),
    )
    assert 100 < len(set(roots.values())) < len(input_lines) - 100
    assert row_multiset(groups_df) == row_multiset(
        (line_id, root) for line_id, root in roots.items() if line_id != root
    )
    assert sum(pair_counts) < 2 * len(entries)


def test_grouping_many_small_clusters_matches_brute_force_with_bounded_intermediate_rows(
    spark, monkeypatch
):
    row_counts = []
    original_stored_narrow = lines.stored_narrow
    monkeypatch.setattr(
        lines,
        "stored_narrow",
        lambda df: row_counts.append((stored_df := original_stored_narrow(df)).count())
        or stored_df,
    )
    rng = random.Random(21)
    words = vocabulary(21, 3000)
    originals = [random_text(rng, words, 30)[:49].replace(" ", "x") for _ in range(60)]
    # Each text yields two clusters that are 13 edits apart (one over the threshold), except for the last line of each.
    suffixes = [
        ["ccc", "ddd", "eee", "fff", "zzg"],
        ["hhh", "iii", "jjj", "kkk", "zzl"],
    ]
    input_lines = [
        f"{line} {10 * digit}{suffix}"
        for line in originals
        for digit, cluster_suffixes in zip("01", suffixes)
        for suffix in cluster_suffixes
    ]
    lines_df = create_df(
        spark, "line long, text string", enumerate(input_lines)
    ).withColumn("length", F.length("text"))
    lines_df = lines.stored(lines_df.coalesce(1))
    entries_df = lines_df.selectExpr(
        "line", "length", "explode(array(-1L, line div 5)) AS bucket"
    )
    groups_df = lines._group_near_duplicates(entries_df, lines_df, 0.8)

    max_length = F.greatest("a.length", "b.length")
    join_condition = F.expr("a.line < b.line") & (
        5 * F.levenshtein("a.text", "b.text") <= max_length
    )
    edges_df = (
        lines_df.alias("a")
        .join(lines_df.alias("b"), join_condition)
        .select("a.line", "b.line")
    )
    roots = smallest_reachable(range(len(input_lines)), edges_df.collect())
    assert len(set(roots.values())) == len(originals)
    assert row_multiset(groups_df) == row_multiset(
        (line_id, root) for line_id, root in roots.items() if line_id != root
    )
    assert max(row_counts) < 5 * len(input_lines)


def test_deletion_variants_drop_up_to_two_words_without_lambdas(spark):
    input_lines = [
        "solo",
        "ab cd",
        "a very much longer word",
        "to be or not to be",
        "é 中文 ß x y",
    ]
    lines_df = create_df(
        spark, "line long, text string", enumerate(input_lines)
    ).withColumn("length", F.length("text"))
    variants = [
        (line_id, len(text), " ".join(remaining_words))
        for line_id, text in enumerate(input_lines)
        for n_deleted in range(3)
        for remaining_words in combinations(
            text.split(), max(len(text.split()) - n_deleted, 0)
        )
        if 2 * len(" ".join(remaining_words)) > len(text)
    ]
    expected_df = create_df(
        spark, "line long, length int, rest string", variants
    ).withColumn("rest", F.xxhash64("rest"))
    actual_df = lines._build_deletion_variants(lines_df, F.split("text", " "), " ")
    assert set(actual_df.collect()) == set(expected_df.collect())
    assert "lambda" not in explain_plan(actual_df)


def test_directional_edit_distance_matches_levenshtein(spark):
    rng = random.Random(20)
    words = vocabulary(20, 40, "ba dé ki ß 中 😀")
    rows = []
    for _ in range(100):
        body, *affixes = (
            random_text(rng, words, length)
            for length in (80, rng.randrange(30), rng.randrange(30))
        )
        variant = apply_random_edits(rng, body, 5)
        rows += [
            (body + affixes[0], variant + affixes[1]),
            (affixes[0] + body, affixes[1] + variant),
        ]
    left, right = F.col("one"), F.col("other")
    distance_cols = lines._directional_edit_distance(
        left, right, F.lit(70)
    ), F.levenshtein(left, right)
    results = (
        create_df(spark, "one string, other string", rows)
        .select(*distance_cols)
        .collect()
    )
    assert {expected <= 70 for _, expected in results} == {True, False}
    assert all(
        actual == (expected if expected <= 70 else -1) for actual, expected in results
    )


def test_deduplicate_lines_handles_empty_input(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
