"""Edit-distance similarity self-join on lines, using only built-in Spark functions.

Based on Li et al., "Pass-Join" (2011). If a line is split into ``k + 1`` segments, ``k`` edits
leave at least one intact. Each line is therefore indexed by its segments, and probes the index with
the substrings that could be a segment of a line of equal or slightly smaller length.

Three changes reduce the shuffle cost. Lines in the same length bucket are segmented the same way,
which halves the number of probes. Each line is first compared with the *heads* of its keys (the
first few lines in each posting list); this resolves a cluster of near duplicates with a few
comparisons per line, and resolved lines are never joined to each other. Finally, hot keys are not
joined directly: the shared segment is removed, and the remainder is segmented and indexed again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm.shuffling import join_lookup, settle
from ridemill.operators.frames import union_all

# All states of the edit automaton must fit in one long.
MAX_SUPPORTED_EDITS = 4
# Up to this many lines per segment, comparing sketches is cheaper than splitting again.
HOT_KEY_THRESHOLD = 10_000
# Number of heads per key. A line they do not resolve is also joined with the key's other lines.
NUM_HEADS = 16


def bounded_edit_distance(one: str, other: str, max_edits: int) -> Column:
    """Return the edit distance of two character-array columns, or null if above ``max_edits``.

    The computation is bit-parallel. One long holds the whole band: a row of bits per edit count,
    with one bit per reachable diagonal. Each character advances all rows with a few shifts.
    """
    rows = range(max_edits + 1)
    width = 2 * max_edits + 2
    row_start_mask = sum(1 << (row * width) for row in rows)
    band_mask = row_start_mask * ((1 << (width - 1)) - 1)
    matches = " | ".join(
        f"if(get({other}, at + {bit - max_edits}) = get({one}, at), {row_start_mask << bit}L, 0L)"
        for bit in range(width - 1)
    )
    inserted = (
        f"({' | '.join(f'shiftleft(state, {row * (width + 1)})' for row in rows)})"
    )
    substituted = f"shiftleft({inserted}, {width})"
    deleted = f"shiftleft({inserted}, {width - 1})"
    next_state = (
        f"(({inserted} & ({matches})) | {substituted} | {deleted}) & {band_mask}L"
    )
    diagonal = f"size({other}) - size({one})"
    distance_cases = " ".join(
        f"WHEN bit_get({inserted}, {row * width + max_edits} + {diagonal}) = 1 THEN {row}"
        for row in rows
    )
    return F.expr(f"""CASE WHEN abs({diagonal}) <= {max_edits} THEN aggregate(
            sequence(0, size({one})),
            {1 << max_edits}L,
            (state, at) -> if(state = 0 OR at = size({one}), state, {next_state}),
            state -> CASE {distance_cases} END) END""")


def _length_bucket(length: str) -> str:
    """Return SQL that rounds a length down to its four most significant bits."""
    dropped_bits = f"greatest(length(bin({length})) - 4, 0)"
    return f"shiftleft(shiftright({length}, {dropped_bits}), {dropped_bits})"


def with_postings(lines: DataFrame, max_edits: int, scope: str = "0L") -> DataFrame:
    """Add a ``postings`` column with the segments and probe substrings of each ``line``.

    Each posting has a ``key``, ``start``, ``width`` and ``is_segment`` flag. There is always an
    intact segment ``i`` with at most ``i`` edits before it and ``k - i`` after it. Measured from
    the nearer end of the line, it shifts by at most ``min(i, k - i)``.
    """
    width = f"int(class div {max_edits + 1})"
    postings = []
    for i in range(max_edits + 1):
        n_after = max_edits - i
        offset = (
            f"{i} * {width}" if i <= n_after else f"_length - {n_after + 1} * {width}"
        )
        for shift in range(-min(i, n_after), min(i, n_after) + 1):
            substring = f"substr(line, {offset} + {shift} + 1, {width})"
            postings.append(f"""named_struct(
                    'key', xxhash64({scope}, class, {i}, {substring}),
                    'is_segment', {shift} = 0 AND class = _classes[0],
                    'start', greatest({offset} + {shift}, 0),
                    'width', {width})""")
    lengths = (f"greatest(_length - {delta}, 0)" for delta in range(max_edits + 1))
    length_buckets = f"array_distinct(array({', '.join(map(_length_bucket, lengths))}))"
    all_postings = (
        f"flatten(transform(_classes, class -> array({', '.join(postings)})))"
    )
    return (
        lines.withColumn("_length", F.length("line"))
        .withColumn("_classes", F.expr(length_buckets))
        .withColumn("postings", F.expr(all_postings))
        .drop("_length", "_classes")
    )


def _parity_sketch(n: int) -> Column:
    """Return a 64-bit parity sketch of character n-grams. An edit flips at most ``2 * n`` bits."""
    ngram = ", ".join(f"get(characters, at + {offset})" for offset in range(n))
    return F.expr(f"""aggregate(sequence({1 - n}, size(characters)), 0L,
            (parity, at) -> parity ^ shiftleft(1L, hash({ngram}) & 63))""")


def _with_postings_and_sketch(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each non-null ``line`` with ``postings`` and ``about`` (length, sketches and id)."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")
    metadata = F.struct(
        F.length("line").alias("length"),
        _parity_sketch(1).alias("letters"),
        _parity_sketch(2).alias("pairs"),
        "line_id",
    )
    with_chars = lines.filter("line IS NOT NULL").withColumn(
        "characters", F.split("line", "")
    )
    return settle(
        with_postings(with_chars.select(metadata.alias("about"), "line"), max_edits),
        "postings",
    )


def _may_be_similar(max_edits: int) -> str:
    """Return a SQL predicate that prefilters ``one`` and ``other`` by length and sketches."""
    return f"""abs(one.length - other.length) <= {max_edits}
        AND bit_count(one.letters ^ other.letters) <= {2 * max_edits}
        AND bit_count(one.pairs ^ other.pairs) <= {4 * max_edits}"""


def _join_postings(postings: DataFrame, max_edits: int) -> DataFrame:
    """Return id pairs of lines that share a key, where one may be the other's earlier source."""
    segments = postings.filter("is_segment").selectExpr(
        "key", "is_open", "about AS one", "source AS one_source"
    )
    # Unresolved (is_open) probes join all segments; resolved probes join only unresolved segments.
    join_flags = "explode(if(is_open, array(true, false), array(true))) AS is_open"
    probes = postings.selectExpr(
        "key", join_flags, "about AS other", "source AS other_source"
    )
    is_earlier = """one.line_id < coalesce(other_source, other.line_id)
        OR other.line_id < coalesce(one_source, one.line_id)"""
    return (
        segments.join(probes, ["key", "is_open"])
        .filter(f"{_may_be_similar(max_edits)} AND one < other AND ({is_earlier})")
        .selectExpr("one.line_id AS one_id", "other.line_id AS other_id")
    )


def _find_candidate_pairs(
    posted: DataFrame, max_edits: int, hot_key_threshold: int
) -> DataFrame:
    """Return candidate pairs to verify, given each line's current ``source`` and ``is_open``."""
    candidates = []
    posted = posted.withColumn("is_indexed", F.lit(True))
    state_cols = ("about", "source", "is_open")
    is_hot_key = (F.count_if("is_segment") > hot_key_threshold) & F.max("is_open")
    while True:
        postings = posted.select(
            *state_cols, "line", "is_indexed", F.inline("postings")
        )
        postings = postings.withColumn(
            "is_segment", F.expr("is_segment AND is_indexed")
        )
        # Skip lines too short to split: with so few characters left, there cannot be many of them.
        keys = (
            postings.filter("width > 0")
            .groupBy("key")
            .agg(is_hot_key.alias("is_crowded"))
        )
        hot_keys = settle(keys.filter("is_crowded").select("key"), "crowded-keys")
        if hot_keys.isEmpty():
            return union_all(
                [*candidates, _join_postings(postings, max_edits)]
            ).distinct()
        candidates.append(
            _join_postings(
                join_lookup(postings, hot_keys, "key", "left_anti"), max_edits
            )
        )
        remainder = F.expr("concat(left(line, start), substr(line, start + width + 1))")
        to_reindex = (
            join_lookup(postings, hot_keys, "key", "left_semi")
            .groupBy(*state_cols, remainder.alias("line"), F.col("key").alias("scope"))
            .agg(F.max("is_segment").alias("is_indexed"))
        )
        posted = settle(with_postings(to_reindex, max_edits, "scope"), "postings")


def _distances(pairs: DataFrame, posted: DataFrame, max_edits: int) -> DataFrame:
    """Keep the (``one_id``, ``other_id``) pairs within ``max_edits`` and add their ``distance``."""
    lines = posted.select("about.line_id", "line")
    joined = pairs
    for side in ("one", "other"):
        joined = join_lookup(joined, lines.toDF(f"{side}_id", side), f"{side}_id")
    joined = joined.withColumns({side: F.split(side, "") for side in ("one", "other")})
    # A generator evaluates the distance once; a filter would duplicate the expression in the plan.
    distance = F.array_compact(
        F.array(bounded_edit_distance("one", "other", max_edits))
    )
    return joined.select(*pairs.columns, F.explode(distance).alias("distance"))


def _match_against_heads(posted: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``line_id`` that matches a head, with the earliest ``source`` and ``distance``.

    For each key, a line is verified against the first head that passes the sketch filter.
    ``is_open`` is true if some line before its source has been neither ruled out nor matched.
    """
    postings = posted.selectExpr(
        "about AS other", "explode(array_distinct(postings.key)) AS key"
    )
    # Spark applies the per-key rank limit within each task, before the window shuffle.
    rank = F.row_number().over(Window.partitionBy("key").orderBy("other.line_id"))
    heads = (
        postings.withColumn("rank", rank)
        .filter(F.col("rank") <= NUM_HEADS)
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list(struct(rank, other))).other AS heads"))
        .filter("size(heads) > 1")
    )
    candidate_head = (
        f"get(filter(heads, one -> {_may_be_similar(max_edits)}), 0).line_id"
    )
    pairs = (
        join_lookup(postings, heads, "key", "inner")
        .selectExpr(
            "other.line_id AS other_id",
            f"{candidate_head} AS head",
            "element_at(heads, -1).line_id AS last_head",
        )
        .groupBy("other_id")
        .agg(
            F.expr("min(coalesce(head, last_head)) AS first_head"),
            F.expr("collect_set(if(head < other_id, head, NULL)) AS heads"),
        )
        .select("other_id", "first_head", F.explode("heads").alias("one_id"))
    )
    match = F.expr(
        "struct(one_id AS source, distance, one_id != first_head AS is_open)"
    )
    return (
        _distances(pairs, posted, max_edits)
        .groupBy(F.col("other_id").alias("line_id"))
        .agg(F.min(match).alias("match"))
        .select("line_id", "match.*")
    )


def find_earliest_similar_lines(
    lines: DataFrame, max_edits: int, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each ``line_id`` with an earlier match, its smallest ``source`` and the ``distance``.

    Equivalent to taking each line's earliest match from ``find_similar_line_pairs``, but the cost
    of a near-duplicate cluster is linear in its size rather than quadratic.
    """
    posted = _with_postings_and_sketch(lines, max_edits)
    head_matches = settle(_match_against_heads(posted, max_edits), "similar-heads")
    with_state = posted.withColumn("line_id", F.col("about.line_id")).join(
        head_matches, "line_id", "left"
    )
    pairs = _find_candidate_pairs(
        with_state.fillna({"is_open": True}), max_edits, hot_key_threshold
    )
    other_matches = _distances(pairs, posted, max_edits).selectExpr(
        "greatest(one_id, other_id) AS line_id",
        "least(one_id, other_id) AS source",
        "distance",
    )
    return (
        union_all([head_matches, other_matches])
        .groupBy("line_id")
        .agg(F.min(F.struct("source", "distance")).alias("match"))
        .select("line_id", "match.*")
    )


def find_similar_line_pairs(
    lines: DataFrame, max_edits: int, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each line pair within ``max_edits`` once: ``one_id``, ``other_id`` and ``distance``.

    ``lines`` must have a unique ``line_id`` and a ``line``; null lines never match. Deduplicate
    identical lines first, since every pair of them would be returned. An edit inserts, deletes or
    replaces one code point. ``hot_key_threshold`` affects only performance, never the result.
    """
    posted = _with_postings_and_sketch(lines, max_edits)
    null_source = F.lit(None).cast(lines.schema["line_id"].dataType)
    unresolved = posted.withColumns({"source": null_source, "is_open": F.lit(True)})
    return _distances(
        _find_candidate_pairs(unresolved, max_edits, hot_key_threshold),
        posted,
        max_edits,
    )
