"""Count the participants that share each pair of codes, as the sparse product X^T X of the participant-code matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.operators.lookups import join_lookup

CODES_PER_TILE = 256


def count_cooccurrences(
    participant_codes: DataFrame, codes_per_tile: int = CODES_PER_TILE
) -> DataFrame:
    """Count participants (``n_both``) for each pair ``code_a < code_b``, given distinct ``eid`` and ``code`` rows.

    This avoids generating a row per participant and pair: each task multiplies the code lists of many participants
    and emits only partial sums. A long list is split into ``n`` tiles, and the n * n blocks of its product are
    distributed across tasks.
    """
    tile_counts_df = (
        participant_codes.groupBy("eid")
        .agg(F.expr(f"ceil(count(*) / {codes_per_tile}) AS tiles"))
        .where("tiles > 1")
    )
    block_ids_sql = "array_union(sequence(tile * n, tile * n + n - 1), sequence(tile, n * n - 1, n))"
    blocks_df = (
        join_lookup(
            participant_codes, tile_counts_df, ["eid"], "left", spread_by="code"
        )
        .selectExpr(
            "eid", "code", "coalesce(tiles, 1) AS n", "pmod(xxhash64(code), n) AS tile"
        )
        .selectExpr("*", f"explode({block_ids_sql}) AS block")
        .groupBy("eid", "block")
        .agg(
            F.expr("collect_list(IF(block div n = tile, code, NULL)) AS row_codes"),
            F.expr("collect_list(IF(block % n = tile, code, NULL)) AS column_codes"),
        )
    )

    def multiply_blocks(batches):
        for batch in batches:
            rows = batch["row_codes"]
            columns = batch["column_codes"]
            codes = pc.unique(
                pa.concat_arrays([rows.flatten(), columns.flatten()])
            ).sort()
            row_code_ids = pc.index_in(rows.flatten(), codes).to_numpy()
            offsets = pc.subtract(columns.offsets, columns.offsets[0])
            column_code_ids = pa.ListArray.from_arrays(
                offsets, pc.index_in(columns.flatten(), codes)
            )
            block_indices = rows.value_parent_indices().to_numpy()[
                np.argsort(row_code_ids)
            ]
            partial_sums = []
            for code_id, code_blocks in enumerate(
                np.split(block_indices, np.cumsum(np.bincount(row_code_ids))[:-1])
            ):
                paired_ids = column_code_ids.take(code_blocks).flatten().to_numpy()
                unique_ids, counts = np.unique(
                    paired_ids[paired_ids > code_id], return_counts=True
                )
                partial_sums.append(
                    (np.full_like(unique_ids, code_id), unique_ids, counts)
                )
            code_a, code_b, n = map(np.concatenate, zip(*partial_sums))
            yield pa.record_batch(
                {"code_a": codes.take(code_a), "code_b": codes.take(code_b), "n": n}
            )

    products_df = blocks_df.drop("eid", "block").mapInArrow(
        multiply_blocks, "code_a string, code_b string, n bigint"
    )
    return products_df.groupBy("code_a", "code_b").agg(F.expr("sum(n) AS n_both"))
