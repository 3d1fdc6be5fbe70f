"""Tests for entity resolution of free-text institution names. Names and typos are synthetic."""

from rollbook.jobs.duplicates import institution_entity_resolution
from rollbook.jobs.reports import applications_by_institution
from rollbook.plans.matching import resolve_institutions
from tests.support import query, rows, sample_dir, table

FILLER = " and so on" * 10
ORO = "Oro Institute of Technology"
VANE = "École Vanel"
OTHER = "Ulm Institute of Technology"

# Raw name -> (row count, resolved entity, match method).
EXPECTED = {
    ORO: (9, ORO, "name"),
    "ORO  inst. of tech.": (2, ORO, "name"),
    "Oro Institute of Tecnology": (1, ORO, "typo"),
    "Oro Inst of Tecnolog": (1, ORO, "typo"),
    "oiot": (1, ORO, "initials"),
    f"{FILLER} I went to oro institute of technology, then École Vanel": (
        1,
        ORO,
        "mention",
    ),
    OTHER: (4, OTHER, "name"),
    VANE: (3, VANE, "name"),
    "ecole vanel ": (1, VANE, "name"),
    "Eastern Voyagers": (4, "Eastern Voyagers", "name"),
    "EV": (2, "EV", "unresolved"),
    f"nowhere{FILLER}": (1, f"nowhere{FILLER}", "unresolved"),
    "???": (1, "???", "unresolved"),
    "-": (1, "-", "unresolved"),
}


def test_resolves_variants_and_leaves_ambiguous_names_unresolved(spark):
    texts = [text for text, (count, *_) in EXPECTED.items() for _ in range(count)]
    learners_df = table(
        spark, "institution string", [(t,) for t in [*texts, None, "NULL", " "]]
    )
    actual = resolve_institutions(learners_df).collect()
    resolved = {
        row.institution: (row.learner_rows, row.entity_name, row.method)
        for row in actual
    }
    assert resolved == EXPECTED
    assert {row.entity_rows for row in actual if row.entity_name == ORO} == {15}


def test_each_raw_institution_name_is_resolved_once(spark):
    data_dir = sample_dir("sf0.01")
    raw_counts = query(
        data_dir,
        """SELECT institution, count(*) FROM learners
           WHERE institution <> 'NULL' AND trim(institution, ' ') <> '' GROUP BY ALL""",
    )
    actual = rows(institution_entity_resolution(spark, data_dir))
    assert [row[:2] for row in actual] == raw_counts
    entities = {row[2]: row[3] for row in actual}
    normalized = {(" ".join(row[0].lower().split()), row[2]) for row in actual}
    assert (
        len(dict(normalized)) == len(normalized) > len(entities)
        and None not in entities
    )
    assert sum(entities.values()) == sum(count for _, count in raw_counts)


def test_applications_are_grouped_by_entity_and_totals_reconcile(spark, odd_dir):
    actual = {
        row[0]: row[2:] for row in rows(applications_by_institution(spark, odd_dir))
    }
    count_sql = "SELECT count(*), count(DISTINCT user_id) FROM {{etl_master_refresh}}"
    assert [tuple(map(sum, zip(*actual.values())))] == query(odd_dir, count_sql)
    nord_counts = [
        counts for name, counts in actual.items() if name and name.endswith("cole Nord")
    ]
    assert nord_counts == query(
        odd_dir, count_sql + " WHERE institution LIKE '_cole Nord'"
    )


def get_entity_mapping(spark, counts: dict[str, int]) -> dict[str, tuple[str, str]]:
    records = [(text,) for text, count in counts.items() for _ in range(count)]
    resolved = resolve_institutions(
        table(spark, "institution string", records)
    ).collect()
    return {row.institution: (row.entity_name, row.method) for row in resolved}


def test_all_match_methods_apply_regardless_of_name_length(spark):
    name_12_words = (
        "Royal Free School for Applied Marine and Coastal Sciences of Upper Vanel"
    )
    name_13_words = (
        "New Open College for Advanced Mining and Desert Studies of Lower West Ulm"
    )
    expected = {
        "4th District School Oro": (50, "4th District School Oro", "name"),
        "5th District School Oro": (40, "5th District School Oro", "name"),
        "45th District School Oro": (1, "45th District School Oro", "name"),
        "5th Distrct School Oro": (1, "5th District School Oro", "typo"),
        "Vanel Lyceum II": (3, "Vanel Lyceum II", "name"),
        "Vanel Lyceum III": (2, "Vanel Lyceum III", "name"),
        name_12_words: (2, name_12_words, "name"),
        name_12_words.replace("Marine", "Marime"): (1, name_12_words, "typo"),
        name_13_words: (2, name_13_words, "name"),
        name_13_words.replace("Mining", "Minng"): (1, name_13_words, "typo"),
        f"I attended {name_13_words}": (1, name_13_words, "mention"),
        "NOCAMDSLWU": (1, name_13_words, "initials"),
        "Oro University": (1, "Oro University", "name"),
        "North Oro University": (1, "North Oro University", "name"),
        "I study at Oro University": (5, "Oro University", "mention"),
        f"I study at Oro University{FILLER}": (1, "Oro University", "mention"),
        ORO: (1, ORO, "name"),
        "OIT": (1, ORO, "initials"),
        "O.I.T.": (1, ORO, "initials"),
    }
    actual = get_entity_mapping(
        spark, {text: count for text, (count, *_) in expected.items()}
    )
    assert actual == {text: tuple(result) for text, (_, *result) in expected.items()}
