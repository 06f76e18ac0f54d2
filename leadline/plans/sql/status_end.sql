-- uses: logged_stays
SELECT issue_id, from_string, to_string, created, ended FROM logged_stays
