import os

import pytest


@pytest.fixture(scope="session")
def vocabulary(tmp_path_factory) -> str:
    """A small rank file made up for the tests: all single bytes and some longer pieces."""
    import base64

    longer = [b"th", b"the", b" the", b"ab", b"abc", b"bca", b"cab", b" a", b"  ", b"ing", "é".encode(), b"there"]
    pieces = [*longer, *(bytes([b]) for b in range(256))]
    path = os.path.join(tmp_path_factory.mktemp("vocabulary"), "ranks")
    with open(path, "wb") as out:
        out.writelines(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces))
    return path
