import pytest
from pyspark.sql.conf import RuntimeConfig

from roomledger.llm.resampling import (
    sample_by_weight,
    fit_importance,
    add_importance_weights,
)
from roomledger.llm.settings import (
    SHUFFLE_CLEANUP_SETTING,
    TEXT_SETTINGS,
    freeing_shuffles,
)
from tests.llm.corpus import documents


def test_operators_do_not_modify_preconfigured_session(spark, monkeypatch):
    docs = documents(spark, [(1, "one two"), (2, "two three")])
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        monkeypatch.setattr(
            RuntimeConfig,
            "set",
            lambda _, name, value: pytest.fail(f"{name} was set to {value}"),
        )
        sampled_df = sample_by_weight(
            add_importance_weights(docs, fit_importance(docs, docs)),
            percent=50,
            min_words=1,
        )
        assert sampled_df.filter("rank = 1").count() == 1
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


@pytest.mark.parametrize(
    ("chosen", "inside"), [(None, "true"), ("false", "false"), ("true", "true")]
)
def test_shuffle_cleanup_setting_is_restored_after_failure(spark, chosen, inside):
    session = spark.newSession()
    if chosen:
        session.conf.set(SHUFFLE_CLEANUP_SETTING, chosen)
    with pytest.raises(OSError), freeing_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == inside
        raise OSError
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) == chosen
