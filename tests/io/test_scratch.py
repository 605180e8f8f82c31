import pytest

from eventlens.folders import materialize, scratch_folder, scratch_scope


def test_scratch_scope_removes_only_its_own_folders(spark):
    before_scope = scratch_folder(spark)
    with scratch_scope():
        outer_folder = scratch_folder(spark)
        with scratch_scope():
            inner_folder = scratch_folder(spark)
            result_df = materialize(
                materialize(spark.range(5), inner_folder), before_scope
            )
        assert outer_folder.exists() and not inner_folder.exists()
    after_scope = scratch_folder(spark)
    assert [
        folder.exists() for folder in (before_scope, outer_folder, after_scope)
    ] == [True, False, True]
    assert sorted(row.id for row in result_df.collect()) == list(range(5))


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope():
        folder = scratch_folder(spark)
        raise ZeroDivisionError
    assert not folder.exists()
