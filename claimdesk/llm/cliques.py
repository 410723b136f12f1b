"""Find cliques of mutually similar n-gram sets without pairwise comparisons.

Suppose a set is missing ``m`` n-grams of a template ``P`` and has ``x`` extra n-grams. Two such sets have an
intersection of size at least ``|P| - m - m'`` and a union of size at most ``|P| + x + x'``. So any two sets with

    m + threshold * x <= (1 - threshold) * |P| / 2

meet the Jaccard similarity threshold. A large group of near-duplicates thus needs only one comparison per set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    size,
    sort_array,
    xxhash64,
)

from claimdesk.llm.tiles import BUCKET_KEY
from claimdesk.operators.frames import first_per_key, top_per_key
from claimdesk.scratch import materialize

# Members sampled per bucket to choose its template n-grams by majority vote. The bound holds for any template.
_TEMPLATE_SAMPLE_SIZE = 31


def find_cliques(
    members_df: DataFrame, ngram_sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Assign a ``clique`` to each ``node`` that is within the distance bound of its largest bucket's template.

    ``members_df`` lists the nodes in each bucket along with the bucket size (``nodes``), and ``ngram_sets_df`` holds
    their ``ngrams``. The clique ID is the template's hash, so buckets from different bands can share a clique.
    """
    sample_df = top_per_key(
        members_df, BUCKET_KEY, [xxhash64("doc")], _TEMPLATE_SAMPLE_SIZE
    ).join(ngram_sets_df, "doc")
    grouped_ngrams = sample_df.select(
        *BUCKET_KEY, "nodes", explode("ngrams").alias("ngram")
    ).groupBy(*BUCKET_KEY, "nodes", "ngram")
    majority_ngrams_df = grouped_ngrams.count().filter(
        2 * col("count") > least("nodes", lit(_TEMPLATE_SAMPLE_SIZE))
    )
    templates_df = materialize(
        majority_ngrams_df.groupBy(BUCKET_KEY).agg(
            sort_array(collect_list("ngram")).alias("template")
        )
    )

    template_size = size("template")
    intersection_size = size(array_intersect("ngrams", "template"))
    distance = (
        template_size + threshold * size("ngrams") - (1 + threshold) * intersection_size
    )
    candidates_df = (
        first_per_key(members_df, ["doc"], [desc("nodes"), "band"])
        .join(ngram_sets_df, "doc")
        .join(templates_df, BUCKET_KEY)
    )
    # Subtract an epsilon so that floating-point error cannot admit a set just outside the bound.
    clique_members_df = candidates_df.filter(
        distance < (1 - threshold) * template_size / 2 - 1e-6
    )
    return materialize(
        clique_members_df.select("node", "copies", xxhash64("template").alias("clique"))
    )
