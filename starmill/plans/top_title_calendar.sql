-- When the most-rated titles are rated. Takes the number of titles as :n_titles.

-- name: titled
SELECT ratings.*, movie_title FROM ratings JOIN movies USING (movie_id);

-- name: top_titles
SELECT movie_title, count(*) AS total
FROM titled
GROUP BY movie_title
ORDER BY total DESC, movie_title NULLS LAST
LIMIT :n_titles;

-- name: top_title_calendar
WITH days AS (SELECT movie_title, rated_on, count(*) AS n FROM titled GROUP BY ALL)
SELECT top_titles.movie_title,
    date_format(make_date(2001, month(rated_on), 15), 'MMMM') AS month,
    dayname(rated_on) AS weekday,
    sum(n) AS n,
    total
FROM days JOIN top_titles ON days.movie_title <=> top_titles.movie_title
GROUP BY ALL;
