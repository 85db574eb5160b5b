"""Operations for preparing language-model training data: archives, deduplication,
decontamination, tokenization, search, scoring and licence detection."""
