from ledgerloom.session import MOST_SPLIT_BYTES, pin_settings

SETTING = "spark.sql.files.maxPartitionBytes"


def test_large_input_splits_shrink_and_small_ones_stay(spark):
    before = spark.conf.get(SETTING)
    try:
        for given, kept in [("128m", str(MOST_SPLIT_BYTES)), ("1m", "1m")]:
            spark.conf.set(SETTING, given)
            pin_settings(spark)
            assert spark.conf.get(SETTING).removesuffix("b") == kept
    finally:
        spark.conf.set(SETTING, before)
