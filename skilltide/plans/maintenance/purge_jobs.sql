SELECT * FROM jobs WHERE scraped_at IS NULL OR scraped_at >= DATE '2024-01-30' - 90
