"""Read tokenizer files on the driver and ship them to executors."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

from touchledger.llm.tokens.bpe import ByteLevelTokenizer, JsonTokenizer
from touchledger.llm.tokens.piece_model import PieceModel

Loader = Callable[[], JsonTokenizer | PieceModel]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_tokenizer_loader(path: str) -> Loader:
    """Return a function that loads a SentencePiece `.model` or a `tokenizers` `.json` file inside a task.

    The file's content is serialized with the function, so executors do not need a local copy.
    """
    content = Path(path).read_bytes()
    if Path(path).suffix == ".model":
        return partial(PieceModel, content)
    return partial(
        ByteLevelTokenizer if ByteLevelTokenizer.fits(content) else JsonTokenizer,
        content,
    )
