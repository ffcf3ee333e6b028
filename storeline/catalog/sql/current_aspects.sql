SELECT * FROM aspect_proposals
QUALIFY row_number() OVER (PARTITION BY entity_urn, aspect ORDER BY proposal_id DESC) = 1
