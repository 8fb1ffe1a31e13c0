"""Test full stemming against hand-written cases and a reference implementation, plus the jobs that use it."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escapecast.functions.stemming import (
    INVARIANT_WORDS,
    SPECIAL_STEMS,
    UNDERIVED_WORDS,
    full_stem,
)
from escapecast.functions.text import stem
from escapecast.models.text import stem_batch
from escapecast.plans import text
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from escapecast.plans.text_sql import DEFECT_TOKENS_SQL, STEM_COUNTS_SQL
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def parse_pairs(pairs_text):
    return dict(entry.split(":") for entry in pairs_text.split())


EXPECTED_STEMS = parse_pairs(
    """generalization:general relational:relat connection:connect certificates:certif hopeful:hope running:run
    retries:retri dying:die news:news skies:sky innings:inning proceeds:proceed exceeding:exceed caresses:caress
    ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi status:status agreed:agre feed:feed sing:sing hoping:hope
    hopping:hop luxuriated:luxuri troubled:troubl sized:size falling:fall fixing:fix cry:cri say:say by:by saying:say
    yes:yes youth:youth enjoyment:enjoy communication:communic arsenal:arsenal generously:generous consign:consign
    consignment:consign consistency:consist consistently:consist consolation:consol consolatory:consolatori
    conspicuously:conspicu conspirator:conspir constable:constabl knightly:knight knitting:knit knives:knive
    analogies:analog controlling:control effectiveness:effect electricity:electr cafés:café v2s:v2s 𝐚ies:𝐚ie"""
)
STEP_2_SUFFIXES = parse_pairs(
    """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate ator:ate alism:al
    aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble ogi:og fulli:ful
    lessli:less li:"""
)
STEP_3_SUFFIXES = parse_pairs(
    "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
)
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def shape(word):
    return "".join("v" if letter in "aeiouy" else "c" for letter in word)


def ends_with_short_syllable(word):
    return shape(word) == "vc" or (
        shape(word).endswith("cvc") and word[-1] not in "wxY"
    )


def split_suffix(word, suffixes):
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def reference_stem(token):
    if len(token) < 3 or token in SPECIAL_STEMS or token in INVARIANT_WORDS:
        return SPECIAL_STEMS.get(token, token)
    word = ""
    for letter in token:
        word += "Y" if letter == "y" and shape(word[-1:]) != "c" else letter

    def find_region_start(offset):
        index = shape(word).find("vc", offset)
        return len(word) if index < 0 else index + 2

    r1_start = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        find_region_start(0),
    )
    r2_start = find_region_start(r1_start)
    base, suffix = split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix in ("sses", "ied", "ies"):
        word = word[:-2] if suffix == "sses" or len(base) > 1 else word[:-1]
    elif suffix == "s" and "v" in shape(base[:-1]):
        word = base
    if word in UNDERIVED_WORDS:
        return word
    base, suffix = split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1_start else word
    elif suffix and "v" in shape(base):
        ends_with_double = base[-2:] == base[-1] * 2 and base[-1] in "bdfgmnprt"
        needs_e = base.endswith(("at", "bl", "iz")) or (
            len(base) == r1_start and ends_with_short_syllable(base)
        )
        word = base[:-1] if ends_with_double else base + "e" * needs_e
    if len(word) > 2 and word[-1] in "yY" and shape(word[-2]) == "c":
        word = word[:-1] + "i"
    for rules, region_start in (
        (STEP_2_SUFFIXES, r1_start),
        (STEP_3_SUFFIXES, r1_start),
        (STEP_4_SUFFIXES, r2_start),
    ):
        base, suffix = split_suffix(word, rules)
        if suffix and len(base) >= (r2_start if suffix == "ative" else region_start):
            word = (
                base + rules[suffix]
                if base[-1] in REQUIRED_PRECEDING_LETTERS.get(suffix, base)
                else word
            )
    base, suffix = split_suffix(word, "el")
    if suffix == "e" and (
        len(base) >= r2_start
        or (len(base) >= r1_start and not ends_with_short_syllable(base))
    ):
        word = base
    elif word.endswith("ll") and len(base) >= r2_start:
        word = base
    return word.replace("Y", "y")


def make_synthetic_words(count):
    rng = random.Random(0)
    inflections = "s es ies ied sses ed eed ing ly y e l".split()
    suffixes = [*STEP_2_SUFFIXES, *STEP_3_SUFFIXES, *STEP_4_SUFFIXES, *inflections * 5]
    prefixes = ["", "", "", "", "", "gener", "commun", "arsen"]
    return {
        "".join(
            [
                rng.choice(prefixes),
                *rng.choices("aeiyybdlnsttwxé𝐚1", k=rng.randint(0, 6)),
            ]
        )
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(count)
    }


def collect_stems(spark, tokens, stemmer=full_stem):
    tokens_df = spark.createDataFrame(pa.table({"token": sorted(tokens)}))
    return dict(tokens_df.withColumn("stem", stemmer(F.col("token"))).collect())


def test_full_stem_matches_known_stems(spark):
    assert (
        collect_stems(spark, EXPECTED_STEMS)
        == EXPECTED_STEMS
        == {word: reference_stem(word) for word in EXPECTED_STEMS}
    )


def test_full_stem_matches_reference_on_synthetic_words(spark):
    words = make_synthetic_words(20_000)
    assert collect_stems(spark, words) == {word: reference_stem(word) for word in words}


def test_stem_batch_matches_light_stem_column_expression(spark):
    stems = collect_stems(spark, make_synthetic_words(5000), stem)
    assert stem_batch(pa.array(list(stems))).to_pylist() == list(stems.values())


def test_word_families_group_corpus_tokens_by_full_stem(spark, data_dir):
    families, expected = defaultdict(list), []
    for token, light_stem, occurrences, _ in run_sql(data_dir, STEM_COUNTS_SQL):
        families[reference_stem(token)].append((-occurrences, token, light_stem))
    for family_stem, members in families.items():
        family_stats = (
            -sum(member[0] for member in members),
            min(members)[1],
            len({member[2] for member in members}),
        )
        expected += [
            (token, family_stem, -negated_count, *family_stats)
            for negated_count, token, _ in members
        ]
    families_df = text.group_word_families(spark, data_dir)
    assert "Python" not in get_physical_plan(families_df)
    assert_same_rows(families_df.collect(), expected)
    assert max(row[-1] for row in expected) > 1


def test_word_families_are_empty_for_empty_input(spark, write_tables):
    assert text.group_word_families(spark, write_tables()).isEmpty()


@pytest.mark.parametrize("plans", [[], ["as_if_large"]])
def test_vocabularies_and_sequences_support_full_stemming(
    spark, small_dir, request, plans
):
    list(map(request.getfixturevalue, plans))
    from_clause = (
        f"FROM ({TRAINING_POPULATION_SQL}) JOIN ({DEFECT_TOKENS_SQL}) USING (record_id)"
    )
    records = run_sql(
        small_dir, f"SELECT cluster_id, record_id, split, tokens {from_clause}"
    )
    stemmed = [
        (*keys, [reference_stem(token) for token in tokens])
        for *keys, tokens in records
    ]
    counts = Counter(
        (cluster_id, term)
        for cluster_id, _, split, terms in stemmed
        for term in terms
        if split == "train"
    )
    vocabulary = text.build_vocabulary(spark, small_dir, full_stemming=True).collect()
    assert {
        (row["cluster_id"], row["term"]): row["freq"] for row in vocabulary
    } == counts
    indexes = {(row["cluster_id"], row["term"]): row["idx"] for row in vocabulary}
    expected = [
        (
            cluster_id,
            record_id,
            ([0] * 9 + [indexes.get((cluster_id, term), 0) for term in terms])[-9:],
        )
        for cluster_id, record_id, _, terms in stemmed
    ]
    sequences_df = text.encode_token_sequences(
        spark, small_dir, length=9, full_stemming=True
    )
    assert_same_rows(
        collect_sorted_rows(sequences_df, "cluster_id", "record_id", "sequence"),
        expected,
    )


def test_stem_batch_replaces_suffixes_without_regex(monkeypatch):
    monkeypatch.delattr("pyarrow.compute.replace_substring_regex")
    stems = {
        "class": "class",
        "gas": "gas",
        "proceedings": "proceed",
        "éés": "éés",
        "cafés": "café",
        "keys": "kei",
    }
    assert stem_batch(pa.array([None, "", *stems])).to_pylist() == [
        None,
        "",
        *stems.values(),
    ]
    assert stem_batch(pa.array([], pa.string())).to_pylist() == []
