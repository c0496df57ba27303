SELECT doc_id, string_split(text, ' ') AS tokens, len(tokens)::INT AS token_count FROM documents
