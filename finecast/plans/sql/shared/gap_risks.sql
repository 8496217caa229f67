-- The rule's exact probability for an unshipped line, for each of the sixteen lists of gaps.
SELECT [n & 1 > 0, n & 2 > 0, n & 4 > 0, n & 8 > 0] AS gaps,
       [1.0, 1.4, 2.0, 3.0, 3.0][bit_count(n) + 1]::DOUBLE AS score_factor,
       least(0.85, 0.014 * score_factor * if(gaps[1], 4, 1) * if(gaps[2], 2.5, 1)
                   * if(gaps[3], 2, 1) * if(gaps[4], 1.8, 1))::DECIMAL(20, 6) AS probability
FROM range(16) AS patterns(n)
