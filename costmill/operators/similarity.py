"""Edit-distance matching of spellings, implemented as equi-joins on deletion variants.

``texts`` is unique on ``dim`` and ``normalized``; ``names`` has ``dim``, ``name`` and the name's
``normalized`` form. Distances are measured in code points. Spark's size estimates do not account
for the row explosion, so merge hints are used to prevent broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import (
    add_columns,
    top_n_per_group,
    project,
    union_by_name,
    aggregate_by,
)
from costmill.functions.text import sliding_windows
from costmill.operators.graph import connected_components
from costmill.skew import semi_join, lookup, anti_join
from costmill.sources.scratch import checkpoint

MAX_DISTANCE = 2
# A string has about length² / 2 deletion variants, so longer strings are first blocked by segment (thirds).
SHORT_FORM_LENGTH = 32
# Maximum block size. A segment shared by more names than this is too common to use as a join key.
CROWD = 16
# Window size for the character signatures used to pair texts with more distant names.
SIGNATURE_SPAN = 5

_TEXT_KEYS = ["dim", "normalized"]
_PAIR_COLUMNS = [*_TEXT_KEYS, "candidate", "form"]


def find_close_names(texts: DataFrame, names: DataFrame, count: int = 3) -> DataFrame:
    """Find the exact ``count`` nearest names within two edits of each text, breaking ties by ascending name."""
    pairs = _close_candidate_pairs(
        checkpoint(project(texts, *_TEXT_KEYS)), _as_candidates(names), count
    )
    scored = project(
        pairs,
        *_TEXT_KEYS,
        "candidate",
        distance=f"levenshtein(normalized, form, {MAX_DISTANCE})",
    )
    ranked = top_n_per_group(
        scored.filter("distance >= 0").distinct(),
        _TEXT_KEYS,
        "distance, candidate",
        count,
    )
    return project(ranked, *_TEXT_KEYS, "position", "candidate", "distance")


def find_nearest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find the approximate nearest name for each text, with its exact edit distance.

    The search is exact within two edits. Beyond that, a text is compared with one name per character
    signature that they share at a similar position, so the work per text does not grow with the size
    of the master table.
    """
    texts = checkpoint(project(texts, *_TEXT_KEYS))
    names = _as_candidates(names)
    close_matches = checkpoint(
        _select_nearest(_close_candidate_pairs(texts, names, 1)).filter(
            f"distance <= {MAX_DISTANCE}"
        )
    )
    return union_by_name(
        close_matches,
        _select_nearest(
            _distant_candidate_pairs(
                texts.join(close_matches, _TEXT_KEYS, "left_anti"), names
            )
        ),
    )


def cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster spellings connected by single edits that leave their digits unchanged.

    Spellings that differ only at one non-digit position are all one edit apart. Linking each to the
    group's minimum node gives the same connected components as linking every pair.
    """
    spellings = checkpoint(add_columns(spellings, node="md5(dim || ':' || normalized)"))
    edits = add_columns(spellings, cut="explode(sequence(1, length(normalized) + 1))")
    edits = add_columns(
        edits,
        width="explode(if(substr(normalized, cut, 1) RLIKE '[^0-9]', array(0, 1), array(0)))",
    )
    variants = project(
        edits,
        "node",
        "cut",
        around="unhex(md5(dim || ':' || overlay(normalized, '', cut, width)))",
    )
    hubs = aggregate_by(
        variants, ["cut", "around"], other="min(node)", members="count(*)"
    ).filter("members > 1")
    members = connected_components(
        spellings, lookup(variants, hubs.hint("merge"), ["cut", "around"], "inner")
    )
    members = checkpoint(members)
    aggregations = {
        "group_label": "min(normalized)",
        "group_size": "count(*)",
        "group_mentions": "sum(mentions)",
    }
    return project(
        lookup(
            members, aggregate_by(members, ["component"], **aggregations), ["component"]
        ),
        *_TEXT_KEYS,
        "mentions",
        *aggregations,
    )


def _as_candidates(names: DataFrame) -> DataFrame:
    return project(names, "dim", candidate="name", form="normalized")


def _close_candidate_pairs(texts: DataFrame, names: DataFrame, count: int) -> DataFrame:
    """Generate candidate pairs that include each text's ``count`` nearest names within two edits.

    Two strings within two edits share a variant after at most two deletions each. Names of equal length
    that produce the same variant from the same deletion positions take the same number of edits to reach
    from the text, so only the first ``count`` of them need to be kept, however many there are.

    Long names are split into three segments, at least one of which is unchanged by two edits. If few names
    share that segment, they are joined to the text directly. Otherwise the segment is removed from both
    sides and the rest is matched the same way within that block (the ``crowd`` column). This bounds the
    number of names paired with a text on any one join key.
    """
    texts = add_columns(texts, rest="normalized", crowd="0L")
    names = add_columns(names, rest="form", crowd="0L")
    short_texts = []
    short_names = []
    pairs = []
    block_keys = ["dim", "crowd"]
    while True:
        short_texts.append(
            texts.filter(f"length(rest) <= {SHORT_FORM_LENGTH + MAX_DISTANCE}")
        )
        short_names.append(names.filter(f"length(rest) <= {SHORT_FORM_LENGTH}"))
        texts = _segment_blocking_keys(
            texts.filter(f"length(rest) > {SHORT_FORM_LENGTH - MAX_DISTANCE}"),
            MAX_DISTANCE,
        )
        names = _segment_blocking_keys(
            names.filter(f"length(rest) > {SHORT_FORM_LENGTH}"), 0
        )
        large_blocks = checkpoint(
            aggregate_by(names, block_keys, members="count(*)").filter(
                f"members > {CROWD}"
            )
        )
        pairs.append(
            project(
                texts.join(
                    anti_join(names, large_blocks, block_keys).hint("merge"), block_keys
                ),
                *_PAIR_COLUMNS,
            )
        )
        if large_blocks.isEmpty():
            break
        texts = checkpoint(semi_join(texts, large_blocks, block_keys).distinct())
        names = checkpoint(semi_join(names, texts, block_keys))

    join_keys = ["dim", "crowd", "remainder"]
    group_keys = [*join_keys, "length(rest)", "first_cut", "second_cut"]
    top_names = top_n_per_group(
        _deletion_variants(union_by_name(*short_names), "rest"),
        group_keys,
        "candidate",
        count,
    )
    matches = _deletion_variants(union_by_name(*short_texts), "rest").join(
        top_names.hint("merge"), join_keys
    )
    return union_by_name(*pairs, project(matches, *_PAIR_COLUMNS))


def _segment_blocking_keys(rows: DataFrame, tolerance: int) -> DataFrame:
    """Emit a row for each way to remove a third of ``rest`` and hash it into the ``crowd`` blocking key.

    The string length and the segment position may each vary by up to ``tolerance``.
    """
    segments = add_columns(
        rows,
        size=f"explode(sequence(length(rest) - {tolerance}, length(rest) + {tolerance}))",
        shift=f"explode(sequence(-{tolerance}, {tolerance}))",
        part="explode(array(0, 1, 2))",
    )
    segments = add_columns(segments, start="part * (size div 3) + 1 + shift").filter(
        "start > 0"
    )
    return project(
        segments,
        *(name for name in rows.columns if name not in ("rest", "crowd")),
        crowd="xxhash64(crowd, size, part, substr(rest, start, size div 3))",
        rest="overlay(rest, '', start, size div 3)",
    )


def _distant_candidate_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each text with the shortest name for each signature they share at a nearby position.

    The exploded rows carry only hashes, not the full strings.
    """
    texts = add_columns(texts, text_id="xxhash64(normalized)")
    names = add_columns(names, name_id="xxhash64(candidate)", size="length(form)")
    join_keys = ["dim", "signature", "place"]
    name_signatures = project(_signatures(names, "form"), *join_keys, "name_id", "size")
    nearby_positions = "explode(sequence(greatest(place - 2, 0), place + 4))"
    text_signatures = project(
        _signatures(texts, "normalized"),
        "dim",
        "signature",
        "text_id",
        place=nearby_positions,
    )
    matches = lookup(
        text_signatures,
        top_n_per_group(name_signatures, join_keys, "size, name_id", 1).hint("merge"),
        join_keys,
        "inner",
    )
    pairs = project(matches, "dim", "text_id", "name_id").distinct()
    return pairs.join(names, ["dim", "name_id"]).join(texts, ["dim", "text_id"])


def _deletion_variants(rows: DataFrame, text: str) -> DataFrame:
    """Generate every variant of ``text`` with up to two characters deleted. Deleting past the end is a no-op."""
    first_deletions = add_columns(
        rows, first_cut=f"explode(sequence(1, length({text}) + 1))"
    )
    deletion_pairs = add_columns(
        first_deletions,
        second_cut=f"explode(sequence(first_cut, greatest(length({text}), first_cut)))",
    )
    return add_columns(
        deletion_pairs,
        remainder=f"overlay(overlay({text}, '', first_cut, 1), '', second_cut, 1)",
    )


def _signatures(rows: DataFrame, text: str) -> DataFrame:
    """Hash the character at each position with every subset of the following characters in its window.

    Position 0 holds a fallback signature shared by all texts.
    """
    windows = project(
        rows,
        "*",
        f"posexplode(array('') || {sliding_windows(text, SIGNATURE_SPAN)}) AS (place, ahead)",
    )
    subsets = add_columns(
        windows,
        chosen="explode(sequence(0, shiftleft(1, greatest(length(ahead) - 1, 0)) - 1))",
    )
    masked_chars = ", ".join(
        f"if(getbit(chosen, {n}) = 1, substr(ahead, {n + 2}, 1), ' ')"
        for n in range(SIGNATURE_SPAN - 1)
    )
    return add_columns(
        subsets, signature=f"xxhash64(concat(left(ahead, 1), {masked_chars}))"
    )


def _select_nearest(pairs: DataFrame) -> DataFrame:
    nearest = aggregate_by(
        pairs,
        _TEXT_KEYS,
        best="min(struct(levenshtein(normalized, form) AS distance, candidate))",
    )
    return project(nearest, *_TEXT_KEYS, "best.candidate", "best.distance")
