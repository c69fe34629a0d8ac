-- uses: digest
SELECT message_id, rep_count, recipients AS to_addresses, '' AS cc_addresses,
    subject, body FROM digest
