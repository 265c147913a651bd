import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(scope="package", autouse=True)
def executors_lack_the_library():
    """Fail if a task pickles library code by reference instead of serialising it by value."""
    should_pickle_by_reference = cloudpickle._should_pickle_by_reference

    def check_pickle_by_reference(obj, name=None):
        module = getattr(obj, "__module__", None) or getattr(obj, "__name__", "")
        assert not (
            should_pickle_by_reference(obj, name) and module.startswith("intentloop")
        ), obj
        return should_pickle_by_reference(obj, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            cloudpickle, "_should_pickle_by_reference", check_pickle_by_reference
        )
        yield
