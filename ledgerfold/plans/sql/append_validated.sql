-- uses: logged_fillups
SELECT * FROM logged_fillups
