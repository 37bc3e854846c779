-- uses: subs
SELECT * FROM subs
