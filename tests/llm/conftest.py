import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.support import TOKENIZER_DIR
from tillbook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tillbook.llm.document_tokens import DocumentTokenizer


@pytest.fixture(scope="session")
def bpe(spark):
    return ByteBpe.from_file(spark, str(TOKENIZER_DIR / "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def tiktoken_ids(bpe):
    """Return a reference encoder that converts text to token ids with tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return DocumentTokenizer.from_file(
        spark, str(TOKENIZER_DIR / "word_bpe_49k.json"), end_id=2
    )


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that encodes the full text with `tokenizers` and appends the EOS token id."""
    hf_tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))
    return lambda text: [
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]
