import pytest

from courtside.session import checkpoint_root


class Session:
    """Stands in for a session with the given settings."""

    def __init__(self, **settings):
        self.conf = {k.replace("_", "."): v for k, v in settings.items()}


def test_folder_comes_from_the_settings():
    assert checkpoint_root(Session(spark_checkpoint_dir="/shared/c/")) == "/shared/c"
    assert checkpoint_root(Session(courtside_store_dir="/shared/s")) == "/shared/s/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
