import weakref

from roomledger.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_arrow_batch_size,
    releasing_memory,
)


def test_finished_task_frees_objects_in_reference_cycles():
    class State:
        pass

    @releasing_memory
    def double_batches(batches):
        state = State()
        state.itself = state
        state_refs.append(weakref.ref(state))
        yield from (2 * batch for batch in batches)

    state_refs = []
    assert (
        list(double_batches(iter([1, 2]))) == [2, 4]
        and list(double_batches(iter([]))) == []
    )
    assert [ref() for ref in state_refs] == [None, None]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "16m")
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert [
        session.conf.get(BATCH_BYTES_SETTING)
        for session in (default_session, configured_session)
    ] == [str(SLICE_BYTES), "16m"]
