-- uses: staging_build
SELECT * FROM staging_build
