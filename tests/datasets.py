"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os


def sf(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
