from ledgerloom.plans import history
from ledgerloom.sources import versions


def test_later_export_extends_histories_and_rerun_changes_nothing(spark, small_dir, scratch_dir, tmp_path):
    folder = tmp_path / "reference" / "stores"
    folder.mkdir(parents=True)
    # Invented stores.
    (folder / "stores_20260301_000_0001.csv").write_text("store_id,store_name,region\nST900,New,North\n")

    def run():
        rows = history.dimension_history(spark, small_dir, str(tmp_path), scratch_dir).filter("id = 'ST900'").collect()
        return sorted((str(r.valid_from), str(r.valid_to), r.is_current, r.region) for r in rows)

    assert run() == [("2026-03-01", "None", True, "North")]
    (folder / "stores_20260401_000_0001.csv").write_text("store_id,region,store_name\nST900,South,New\n")
    moved = [("2026-03-01", "2026-04-01", False, "North"), ("2026-04-01", "None", True, "South")]
    assert run() == moved
    before = versions.committed_versions(spark, f"{scratch_dir}/history/stores")
    assert run() == moved and versions.committed_versions(spark, f"{scratch_dir}/history/stores") == before == [0, 1]
