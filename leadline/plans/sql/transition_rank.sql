-- uses: logged_stays
SELECT issue_id, from_string, to_string, created, rank FROM logged_stays
