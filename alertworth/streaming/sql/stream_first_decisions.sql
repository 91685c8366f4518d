-- uses: first_decisions
FROM first_decisions
