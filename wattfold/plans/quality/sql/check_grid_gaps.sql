SELECT later.ts, later.region, earlier.ts AS prev_ts
FROM grid_conditions AS later
ASOF JOIN grid_conditions AS earlier ON later.region = earlier.region AND later.ts > earlier.ts
WHERE epoch_us(later.ts) - epoch_us(earlier.ts) > 20 * 60 * 1000000
