"""DuckDB expressions shared by the SQL statements that state the jobs' results."""

# Batch-rule text normalisation: spaces to '_', outer white space removed, lower case.
NORM = "lower(regexp_replace(replace({c}, ' ', '_'), '^\\s+|\\s+$', '', 'g'))"

# Integer denoted by an all-digit text after stripping, else NULL.
PARSE_INT = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]+') "
             "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")

# Batch-rule year: integer within 1000..2025.
SCRIPT_YEAR = ("CASE WHEN (" + PARSE_INT + ") BETWEEN 1000 AND 2025 THEN (" + PARSE_INT + ") END")

# Batch-rule country from a location.
COUNTRY_SCRIPT = ("CASE WHEN {c} IS NULL THEN 'other' "
                  "WHEN regexp_replace(string_split({c}, ',')[-1], '^\\s+|\\s+$', '', 'g') = '' THEN 'other' "
                  "WHEN contains(regexp_replace(string_split({c}, ',')[-1], '^\\s+|\\s+$', '', 'g'), 'n/a') THEN 'other' "
                  "ELSE regexp_replace(string_split({c}, ',')[-1], '^\\s+|\\s+$', '', 'g') END")

# Interactive-rule country: text after the last ', ', exact placeholders to 'other'.
COUNTRY_APP = ("CASE WHEN string_split({c}, ', ')[-1] IN ('', 'n/a') THEN 'other' "
               "ELSE string_split({c}, ', ')[-1] END")

# Catalog rows with the interactive-rule repair of shifted rows applied.
REPAIRED_BOOKS = """
SELECT isbn,
       CASE WHEN NOT shifted THEN book_title
            WHEN contains(book_title, ';') THEN regexp_extract(book_title, '^([\\s\\S]*);', 1)
            ELSE book_title END AS book_title,
       CASE WHEN NOT shifted THEN book_author
            WHEN contains(book_title, ';') THEN string_split(book_title, ';')[-1] END AS book_author,
       CASE WHEN shifted THEN book_author ELSE year_of_publication END AS year_of_publication,
       CASE WHEN shifted THEN year_of_publication ELSE publisher END AS publisher,
       shifted AS repaired
FROM (SELECT *, NOT coalesce(regexp_full_match(year_of_publication, '[0-9]+'), false) AS shifted FROM books)
"""

# Merged rows with titles as stored after repair (interactive rules), all ratings kept.
APP_ROWS = ("SELECT r.user_id, r.isbn, r.book_rating, b.book_title, "
            "coalesce(b.book_author, 'Unknown Author') AS book_author, "
            "coalesce(b.publisher, 'Unknown Publisher') AS publisher, b.year_of_publication "
            "FROM ratings r JOIN readers u ON r.user_id = u.user_id "
            "JOIN (" + REPAIRED_BOOKS + ") b ON r.isbn = b.isbn")

# Merged rows with batch-rule text cleaning.
SCRIPT_ROWS = ("SELECT r.user_id, r.isbn, r.book_rating, u.location, u.age, "
               + NORM.format(c="b.book_title") + " AS book_title, "
               "coalesce(" + NORM.format(c="b.book_author") + ", 'Unknown Author') AS book_author, "
               "coalesce(" + NORM.format(c="b.publisher") + ", 'Unknown Publisher') AS publisher, "
               + SCRIPT_YEAR.format(c="b.year_of_publication") + " AS year_of_publication, "
               + COUNTRY_SCRIPT.format(c="u.location") + " AS country "
               "FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn")

MERGED = ("SELECT r.user_id, u.location, u.age, r.isbn, r.book_rating, b.book_title, b.book_author, "
          "b.year_of_publication, b.publisher, b.image_url_s, b.image_url_m, b.image_url_l "
          "FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn")
