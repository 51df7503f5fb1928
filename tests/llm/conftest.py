import pytest

from riskflow.llm.jaccard_join import BLOCK_SETS_SETTING
from riskflow.llm.packets import FAN_OUT_BITS_SETTING, SLAB_BYTES_SETTING


@pytest.fixture
def small_slabs(small_blocks, configure):
    """Simulate a large corpus with a few hundred texts by forcing many slabs, multiple hops and multi-block groups."""
    configure(SLAB_BYTES_SETTING, 4000)
    configure(FAN_OUT_BITS_SETTING, 3)
    configure(BLOCK_SETS_SETTING, 4)


@pytest.fixture(params=["default sizes", "small slabs"])
def any_sizes(request):
    if request.param == "small slabs":
        request.getfixturevalue("small_slabs")
