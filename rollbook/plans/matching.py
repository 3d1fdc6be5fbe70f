"""Entity resolution for accounts and institution names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from rollbook.functions.numbers import safe_divide
from rollbook.functions.text import NULL_SENTINEL, is_blank, without_accents
from rollbook.operators.duplicates import deduplicate
from rollbook.operators.frames import prepend_literal_columns, union_all
from rollbook.operators.joins import join_lookup
from rollbook.operators.linking import (
    connected_components,
    build_single_edit_edges,
    build_shared_key_edges,
    hash_text,
)
from rollbook.sources.folders import materialize

# Below this length, a single edit is more likely to be a different name than a typo.
MIN_TYPO_LENGTH = 8

# Words that may be omitted from initials.
STOP_WORDS = ["and", "at", "de", "for", "in", "of", "the"]

# Words that indicate a sentence about an institution rather than its name.
PROSE_WORDS = "am attend attended from graduated i is my so studied student study was went".split()

# Matches numbers in institution names: digit sequences or small Roman numerals.
_NUMBER_PATTERN = r"\p{Nd}+|(?<!\S)[ivx]+(?!\S)"

# Abbreviations that are common in institution names.
ABBREVIATIONS = {
    "acad": "academy",
    "coll": "college",
    "inst": "institute",
    "poly": "polytechnic",
    "sch": "school",
    "st": "saint",
    "tech": "technology",
    "uni": "university",
    "univ": "university",
}


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster cleaned accounts transitively by shared email or shared birth date and address."""
    emails = accounts.filter(F.col("email").contains("@")).select(
        "user_id", lower(trim("email")).alias("email")
    )
    demographic_key = ["birth_date", "city", "zipcode"]
    demographics = accounts.filter(
        isnotnull("birth_date") & ~is_blank(F.col("city")) & ~is_blank(F.col("zipcode"))
    ).select("user_id", *demographic_key)
    components = connected_components(
        build_shared_key_edges(emails, "user_id", "email").unionByName(
            build_shared_key_edges(demographics, "user_id", demographic_key)
        )
    )
    cluster_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    clustered = join_lookup(components, cluster_sizes, "root").unionByName(
        cluster_sizes.withColumn("node", F.col("root"))
    )
    return accounts.join(clustered, F.col("user_id") == F.col("node"), "left").select(
        "user_id",
        coalesce("root", "user_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _with_standard_spelling(
    names: DataFrame, col: str, match_key: Column | None = None
) -> DataFrame:
    """Add each typo cluster's most frequent name (``standard_name``) and size (``group_names``).

    If given, ``match_key`` is compared instead of the name.
    """
    spellings = names.withColumn(
        "spelling", F.col(col) if match_key is None else match_key
    )
    candidates = spellings.filter(F.length(col) >= MIN_TYPO_LENGTH)
    components = connected_components(build_single_edit_edges(candidates, "spelling"))
    clustered = (
        spellings.select(*names.columns, hash_text("spelling").alias("node"))
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    standard_names = clustered.groupBy("root").agg(
        F.min(struct(-F.col("learner_rows"), col))[col].alias("standard_name"),
        count("*").alias("group_names"),
    )
    return join_lookup(clustered, standard_names, "root").drop("node", "root")


def _count_institution_names(
    learners: DataFrame, name_expr: Column, output_col: str
) -> DataFrame:
    with_institution = learners.filter(
        (F.col("institution") != NULL_SENTINEL) & (trim("institution") != "")
    )
    return with_institution.groupBy(name_expr.alias(output_col)).agg(
        count("*").alias("learner_rows")
    )


def cluster_spelling_variants(learners: DataFrame) -> DataFrame:
    """Cluster lowercased raw institution names transitively by an edit distance of one."""
    names = _count_institution_names(
        learners, lower(trim("institution")), "institution_name"
    )
    return _with_standard_spelling(materialize(names), "institution_name")


def _normalize_text(text: Column) -> Column:
    """Return lowercase tokens with accents and punctuation removed and abbreviations expanded."""
    cleaned = regexp_replace(without_accents(lower(text)), "['’]", "")
    abbreviation_map = create_map(
        *(lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    return transform(
        regexp_extract_all(cleaned, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0),
        lambda word: coalesce(try_element_at(abbreviation_map, word), word),
    )


def _split_words() -> Column:
    return split("plain", " ")


def _count_prose_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda word: word.isin(PROSE_WORDS)))


def _find_entity_mentions(variants: DataFrame) -> DataFrame:
    """Find the ``start`` and ``size`` of every other ``entity`` mentioned in each ``text`` entity.

    A name's leading bigram is the blocking key, and only spans of the name's length are compared.
    """

    def get_bigram(start: Column | int) -> Column:
        return array_join(F.slice("words", start, 2), " ")

    tokenized = variants.withColumns(
        {"form": hash_text("plain"), "words": _split_words()}
    )
    tokenized = tokenized.withColumn("length", F.size("words")).filter("length > 1")
    prefixes = tokenized.select(
        get_bigram(1).alias("pair"), F.col("length").alias("size")
    ).distinct()
    bigrams = transform(sequence(lit(1), F.size("words") - 1), get_bigram)
    positions = tokenized.select(
        "form", "length", posexplode(bigrams).alias("start", "pair")
    )
    start = F.col("start")
    size = F.col("size")
    length = F.col("length")
    is_valid_span = (start + size <= length) & (size < length)
    candidates = join_lookup(positions, prefixes, "pair", only_if=is_valid_span)
    spans = candidates.groupBy("form").agg(
        collect_list(struct("start", "size")).alias("spans")
    )

    def add_phrase_hash(span: Column) -> Column:
        phrase = array_join(F.slice("words", span["start"] + 1, span["size"]), " ")
        return span.withField("form", hash_text(phrase))

    phrases = tokenized.join(spans, "form").select(
        hash_text("entity").alias("text"),
        "length",
        _count_prose_words(F.col("words")).alias("text_prose"),
        transform("spans", add_phrase_hash).alias("spans"),
    )
    phrases = phrases.select("text", "length", "text_prose", inline("spans"))
    names = tokenized.select(
        "form", "entity", _count_prose_words(F.col("words")).alias("name_prose")
    )
    return join_lookup(phrases, names, "form").filter(
        F.col("text") != hash_text("entity")
    )


def _match_by_mention(variants: DataFrame) -> DataFrame:
    """Match each description to the first name it mentions, breaking ties by longest name.

    A text containing a name counts as a description, rather than a longer name, if its other words
    include prose or outnumber the name's. Names that are themselves descriptions are skipped.
    """
    is_description = (F.col("text_prose") > F.col("name_prose")) | (
        F.col("length") > 2 * F.col("size")
    )
    mentions = materialize(_find_entity_mentions(variants).filter(is_description))
    descriptions = mentions.select(F.col("text").alias("named")).distinct()
    hashed_mentions = mentions.withColumn("named", hash_text("entity"))
    name_mentions = join_lookup(hashed_mentions, descriptions, "named", "left_anti")
    best_matches = deduplicate(name_mentions, "text", [-F.col("start"), "size"]).select(
        "text", "entity"
    )
    members = variants.select("plain", hash_text("entity").alias("text"))
    return join_lookup(members, best_matches, "text").drop("text")


def _match_by_initials(names: DataFrame) -> DataFrame:
    """Match acronyms to the entity, if any, with a majority of the learners for those initials."""
    entities = names.groupBy("entity").agg(F.sum("learner_rows").alias("learner_rows"))
    words = split("entity", " ")
    initials_exprs = (
        array_join(transform(tokens, lambda word: left(word, lit(1))), "")
        for tokens in (words, F.filter(words, lambda word: ~word.isin(STOP_WORDS)))
    )
    candidates = (
        entities.filter(F.col("entity").rlike(r"\S\S"))
        .withColumn("initials", explode(array_distinct(array(*initials_exprs))))
        .filter(F.length("initials") > 1)
    )
    best_matches = candidates.groupBy("initials").agg(
        max_by("entity", "learner_rows").alias("entity"),
        safe_divide(F.max("learner_rows"), F.sum("learner_rows")).alias("confidence"),
    )
    # An acronym is either one word or single letters that were originally separated by dots.
    acronyms = names.filter(
        ~F.col("plain").contains(" ") | ~F.col("plain").rlike(r"\S\S")
    )
    acronyms = acronyms.select(
        "plain", replace("plain", lit(" "), lit("")).alias("initials")
    )
    is_confident = F.col("confidence") > 0.5
    return acronyms.join(best_matches, "initials").select(
        "plain",
        when(is_confident, F.col("entity")).alias("entity"),
        when(is_confident, "initials").alias("method"),
        when(is_confident, F.col("confidence")).alias("confidence"),
    )


def resolve_institutions(learners: DataFrame) -> DataFrame:
    """Resolve each raw ``institution`` value to an entity, trying every matching method.

    An entity's name is its most frequent spelling, preferring mixed case. ``method`` is one of:
    ``name`` (equal after normalizing case, accents, punctuation and abbreviations),
    ``typo`` (never between names with different numbers), ``initials`` (with or without stop
    words), ``mention`` (inside a description), or ``unresolved`` for unmatched prose, symbols and
    ambiguous initials, which remain separate entities. For initials, ``confidence`` is the entity's
    share of the learners among all entities with those initials.
    """
    name_counts = materialize(
        _count_institution_names(
            learners, F.col("institution"), "institution"
        ).withColumn("plain", array_join(_normalize_text(F.col("institution")), " "))
    )
    non_empty = name_counts.filter(F.col("plain") != "")
    variants = non_empty.groupBy("plain").agg(
        F.sum("learner_rows").alias("learner_rows")
    )
    # Repeat the numbers in the match key so names with different numbers are at least two edits apart.
    numbers = array_join(regexp_extract_all("plain", lit(_NUMBER_PATTERN), 0), " ")
    standardized = _with_standard_spelling(
        variants, "plain", concat_ws("#", "plain", numbers)
    )
    variants = materialize(standardized.withColumnRenamed("standard_name", "entity"))

    mention_matches = materialize(
        prepend_literal_columns(_match_by_mention(variants), method="mention")
    )
    names = variants.join(mention_matches, "plain", "left_anti")
    initials_matches = materialize(_match_by_initials(names))
    method = (
        when(F.col("plain") != F.col("entity"), "typo")
        .when(_count_prose_words(_split_words()) == 0, "name")
        .alias("method")
    )
    name_matches = names.join(initials_matches, "plain", "left_anti").select(
        "plain", "entity", method
    )
    matches = [name_matches, initials_matches, mention_matches]
    resolved = materialize(
        join_lookup(name_counts, union_all(matches, fill_missing=True), "plain", "left")
        .withColumn(
            "entity", coalesce("entity", nullif("plain", lit("")), "institution")
        )
        .fillna({"method": "unresolved"})
    )
    is_name_candidate = F.col("method").isin("name", "unresolved")
    raw_name = F.col("institution")
    is_single_case = (raw_name == upper(raw_name)) | (raw_name == lower(raw_name))
    sort_key = when(
        is_name_candidate, struct(is_single_case, -F.col("learner_rows"), raw_name)
    )
    entities = resolved.groupBy("entity").agg(
        trim(F.min(sort_key)["institution"]).alias("entity_name"),
        F.sum("learner_rows").alias("entity_rows"),
    )
    return join_lookup(resolved, entities, "entity").select(
        "institution",
        "learner_rows",
        "entity_name",
        "entity_rows",
        "method",
        "confidence",
    )
