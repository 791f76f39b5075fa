"""Find credentials in texts, and tell live ones from copied examples by who holds them.

A key from a tutorial turns up in the repositories of many unrelated owners, while a leaked one
stays with its owner however often it is copied there. So candidates are hashed, and the distinct
repositories and owners of each hash are counted over the whole corpus. No credential is shuffled
or stored for that, only its hash. Everything runs on built-in functions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_add,
    when,
    zip_with,
)

from tarmac.llm.columns import (
    join_results,
    digest,
    map_span_gaps,
    bind_once,
    text_or_empty,
)
from tarmac.sources.scratch import materialize, workspace


class SecretPattern(NamedTuple):
    """A pattern whose ``group`` is a credential if it has at least ``min_length`` characters.

    A ``certain`` kind is always reported. The others are reported only where they look live.
    """

    name: str
    pattern: str
    certain: bool
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        certain=True,
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", certain=True),
    # A long token that mixes digits with both cases, as most generated keys do.
    SecretPattern(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
        certain=False,
    ),
)


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    text: str = "text",
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Add ``secrets``: each document's findings, by start and then in the order of ``KINDS``.

    A finding has the ``kind``, ``start`` and ``end`` of a whole match (code points from 0, end
    exclusive), its ``secret_hash``, the ``n_owners`` and ``n_repositories`` that hold the value,
    and ``live``. A value is an example, not live, once it has reached both ``example_owners`` and
    ``example_repositories``. Matches of one kind are leftmost and don't overlap.

    Null and empty texts have no findings; texts of any length are scanned whole. A null owner or
    repository counts as one more of them. Repeated rows get the same findings and count once.
    All rows and columns are kept, except that an existing ``secrets`` column is replaced; an empty
    table stays empty.
    """
    content = text_or_empty(text)
    holder = struct(col(owner).alias("owner"), col(repository).alias("repository"))
    keyed = docs.select(
        digest(content).alias("key"), holder.alias("holder"), content.alias("text")
    )
    with workspace(docs.sparkSession, "secrets") as store:
        found = store(
            keyed.select("key", "holder", inline(_find_candidates(col("text"))))
        )
        spread = store(_count_hash_owners(found))
        live = (col("n_owners") < example_owners) | (
            col("n_repositories") < example_repositories
        )
        distinct = found.drop("holder").distinct()
        judged = distinct.join(spread, "secret_hash").withColumn("live", live)
        finding = struct(
            "kind", "start", "end", "secret_hash", "n_owners", "n_repositories", "live"
        )
        in_order = array_sort(
            collect_list(struct("start", "order", finding.alias("it")))
        )
        reported = judged.filter(col("certain") | col("live"))
        per_text = reported.groupBy("key").agg(in_order["it"].alias("secrets"))
        per_text = materialize(per_text, "secrets")
    nothing = array().cast(per_text.schema["secrets"].dataType)
    return join_results(
        docs,
        {"key": digest(content)},
        per_text,
        lambda _, result: {"secrets": coalesce(result["secrets"], nothing)},
    )


def redact(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """The text with one ``marker`` for each stretch that live findings cover; null stays null."""

    def without(spans: Column, reach: Column) -> Column:
        covered = zip_with(spans, reach, lambda span, end: span.withField("end", end))
        pieces = map_span_gaps(
            covered,
            length(text),
            lambda at, size: when(size >= 0, substring(text, at, size)),
        )
        return array_join(pieces, marker)

    live = F.filter(secrets, lambda secret: secret["live"])
    cleaned = bind_once(
        live, lambda spans: without(spans, _prefix_scan(spans["end"], greatest))
    )
    return when(F.size(live) > 0, cleaned).otherwise(text)


def _count_hash_owners(found: DataFrame) -> DataFrame:
    """Distinct holders of each hash. Counting in steps keeps a hash that is everywhere spread."""
    per_owner = (
        found.select("secret_hash", "holder.*")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
    )
    return per_owner.groupBy("secret_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _find_candidates(text: Column) -> Column:
    per_kind = [
        when(text.rlike(kind.pattern), _find_matches(text, kind, order))
        for order, kind in enumerate(SECRET_PATTERNS)
    ]
    return flatten(array_compact(array(*per_kind)))


def _find_matches(text: Column, kind: SecretPattern, order: int) -> Column:
    """A kind's matches. Each ends after all matches so far and all the text between them."""
    whole = regexp_extract_all(text, lit(kind.pattern), 0)
    values = regexp_extract_all(text, lit(kind.pattern), kind.group)
    steps = zip_with(
        split(text, kind.pattern), whole, lambda gap, match: length(gap) + length(match)
    )
    matches = arrays_zip(
        whole.alias("whole"),
        values.alias("value"),
        _prefix_scan(steps, try_add).alias("end"),
    )
    return transform(
        F.filter(matches, lambda match: length(match["value"]) >= kind.min_length),
        lambda match: struct(
            lit(kind.name).alias("kind"),
            lit(order).alias("order"),
            lit(kind.certain).alias("certain"),
            (match["end"] - length(match["whole"])).alias("start"),
            match["end"].alias("end"),
            sha2(match["value"], 256).alias("secret_hash"),
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of numbers from 0 up. Doubling the reach takes n log n steps."""

    def widen(so_far: Column, power: Column) -> Column:
        reach = F.pow(lit(2), power).cast("int")
        return transform(
            so_far,
            lambda own, at: combine(own, coalesce(get(so_far, at - reach), lit(0))),
        )

    def powers(values: Column) -> Column:
        return sequence(lit(0), floor(log2(F.size(values) + 1)).cast("int"))

    return bind_once(
        numbers.cast("array<int>"),
        lambda values: aggregate(powers(values), values, widen),
    )
