import pytest

from reelwright.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def corpus(request, data_root) -> str:
    return str(data_root / (request.config.getoption("--tables") or "sf0.01"))


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()
