-- Each usable listing with each address in its stored e-mail list, lower-cased.
SELECT *,
       lower(unnest(regexp_extract_all(emails, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')))
           AS email
FROM ${usable_listings}
