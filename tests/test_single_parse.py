"""Check that a table reused within a job is parsed once and unpersisted afterwards."""

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from lanewise.plans import cleaning
from lanewise.runtime import intermediates, persist_on_disk
from tests.support import read_written_csv, collect_sorted_rows


@pytest.fixture
def count_scans(spark, monkeypatch):
    """Return a function that patches a module's reader to count scanned rows, keyed by file name."""

    def patch_reader(module, reader_name):
        counts = {}
        original_reader = getattr(module, reader_name)

        def counting_reader(*args):
            file_name = next(
                arg for arg in reversed(args) if isinstance(arg, str)
            ).rpartition("/")[2]
            rows_scanned = counts[file_name] = spark.sparkContext.accumulator(0)
            return original_reader(*args).filter(
                F.udf(
                    lambda: rows_scanned.add(1) or True, "boolean"
                ).asNondeterministic()()
            )

        monkeypatch.setattr(module, reader_name, counting_reader)
        return counts

    return patch_reader


def has_no_persisted_rdds(spark):
    return not spark.sparkContext._jsc.getPersistentRDDs()


def test_persist_on_disk_is_scoped_to_intermediates_context(spark):
    assert not persist_on_disk(spark.range(3)).is_cached
    with pytest.raises(InterruptedError), intermediates():
        persisted_df = persist_on_disk(spark.range(3))
        assert (
            persisted_df.count() == 3
            and persisted_df.storageLevel == StorageLevel.DISK_ONLY
            and not has_no_persisted_rdds(spark)
        )
        raise InterruptedError
    assert has_no_persisted_rdds(spark) and persisted_df.count() == 3


def test_archive_products_file_is_parsed_once(spark, tmp_path, count_scans):
    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "products.csv").write_text("product_id,product_weight_g\na,1\nb,\nc,4\n")
    counts = count_scans(cleaning, "read_csv")
    assert collect_sorted_rows(
        cleaning.normalize_archive(spark, str(raw_dir), str(tmp_path / "out"))
    ) == [("products", 3, 3, 0)]
    assert counts["products.csv"].value == 3 and has_no_persisted_rdds(spark)


def test_dirty_product_rows_are_imputed_and_deduplicated(spark, tmp_path):
    (raw_dir := tmp_path / "raw").mkdir()
    header = "product_id,product_category_name,product_weight_g,product_length_cm\n"
    # Synthetic dirty rows: duplicates, missing IDs, a row that becomes a duplicate after imputation, an embedded newline.
    (raw_dir / "products.csv").write_text(
        header + 'a,Toys,2,\n A ,toys,,x\n,,2,\nNA,NA,2,\nb,"two\nlines",9,\n'
    )
    (raw_dir / "no_products.csv").write_text(header)
    counts = collect_sorted_rows(
        cleaning.normalize_archive(spark, str(raw_dir), str(tmp_path / "out"))
    )
    assert counts == [("no_products", 0, 0, 0), ("products", 5, 3, 2)]
    written = sorted(
        tuple(row.values()) for row in read_written_csv(tmp_path / "out/products.csv")
    )
    assert written == [
        ("", "unknown", "2.0", "0.0"),
        ("a", "toys", "2.0", "0.0"),
        ("b", "two\nlines", "9.0", "0.0"),
    ]
