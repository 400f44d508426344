import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadmill.storage.scratch import materialize
from tests.llm.corpus import generate_text, documents
from tests.support import to_multiset


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Both languages and the insults are synthetic.
    syllables = {"aa": "ba do ki lu me na", "bb": "sch ung ei ter ach"}
    clean = [
        (n, generate_text(n, 80, syllables[lang]), lang, "small" if n < 20 else None)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean.append((120, generate_text(120, 9000, syllables["aa"]), None, "long"))
    toxic = [
        (n, generate_text(n, 60, syllables["aa"]) + " grolph snargle", "aa")
        for n in range(200, 230)
    ]
    unknown_language = [
        (300, None, "aa"),
        (301, "", "aa"),
        (302, "1 2 3 4 5 6", "bb"),
        (303, "на ковре"),
    ]
    duplicates = [(400, clean[0][1], "aa"), (401, clean[1][1] + " ach", "bb"), clean[2]]
    labels = {"doc_id": [*range(100), *range(200, 220)], "toxic": [0] * 100 + [1] * 20}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    source_df = documents(spark, clean + toxic + unknown_language + duplicates)
    results = [source_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    _, non_toxic_df, known_language_df, deduped_df, mixed_df, packed_df = results

    assert to_multiset(non_toxic_df) == to_multiset(
        documents(spark, clean + unknown_language + duplicates)
    )
    assert to_multiset(known_language_df) == to_multiset(
        documents(spark, clean + duplicates)
    )
    assert to_multiset(deduped_df) == to_multiset(documents(spark, clean))
    assert (
        mixed_df.columns == source_df.columns
        and to_multiset(mixed_df).keys() < to_multiset(deduped_df).keys()
    )
    assert set(to_multiset(mixed_df.where("source = 'small'")).values()) == {3}
    assert to_multiset(packed_df.where("start = 0").select("doc_id")) == to_multiset(
        mixed_df.select("doc_id")
    )


@pytest.mark.parametrize("rows", [0, None])
def test_pipeline_runs_end_to_end_on_empty_and_full_input(
    spark, data_root, tmp_path, rows
):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / name)[:rows], tmp_path / name
        )
    packed_pdf = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert packed_pdf.empty == (rows == 0)
    assert (packed_pdf.groupby("sequence_id").length.sum() <= 4096).all()
