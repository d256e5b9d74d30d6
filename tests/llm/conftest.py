import pytest
from hypothesis import settings

# The first call to an Arrow function loads its kernels, which would exceed any Hypothesis deadline.
settings.register_profile("no deadline", deadline=None, derandomize=True)
settings.load_profile("no deadline")


@pytest.fixture(scope="package", autouse=True)
def usual_batches_afterwards(spark):
    """On teardown, reset the Arrow batch size that text operators set on the shared session."""
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
