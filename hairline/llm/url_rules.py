"""Default URL blocklist for crawled training text, in the pattern syntax of compile_pattern_rules."""

# Words that are also substrings of harmless words are wrapped in ^ separators to avoid false positives.
BLOCKLIST_BY_CATEGORY = {
    "gambling": (
        *("^casino^", "^casinos^", "^poker^", "^bets^", "^betting^"),
        *(
            "onlinecasino",
            "sportsbook",
            "freespins",
            "free-spins",
            "no-deposit*bonus",
            "slot-machine",
        ),
    ),
    "pharmacy spam": (
        *("^pills^", "^viagra^", "^cialis^", "^levitra^"),
        *("kamagra", "no-prescription", "without-prescription", "cheap*pharmacy"),
    ),
    "adult": (
        "^porn^",
        "^porno^",
        "^xxx^",
        "^nsfw^",
        "^hentai^",
        "^escorts^",
        "camgirl",
        "sexcam",
        "adult-dating",
    ),
    "piracy": (
        "^warez^",
        "^nulled^",
        "keygen*download",
        "crack*serial-key",
        "free-torrent",
    ),
    "other spam": (
        "payday-loan",
        "buy*followers",
        "buy*backlinks",
        "replica-watch",
        "essay-writing-service",
    ),
    "advertising": (
        "://ads.",
        "adserver",
        "/adclick",
        "/affiliate/*redirect",
        "/banners/",
        "/popunder",
    ),
    "accounts": (
        *(
            "/wp-login.php^",
            "/wp-admin/",
            "/xmlrpc.php^",
            "/login?",
            "/logout?",
            "/signin?",
            "/signup?",
        ),
        *("/oauth/authorize", "/password/reset", "/unsubscribe?"),
    ),
    "shopping carts": ("/cart/*^add^", "^add-to-cart=", "/checkout?", "/wishlist/add"),
    "generated pages": (
        *("^replytocom=", "^action=edit^", "^action=history^", "^oldid=*^diff="),
        *("/search?", "/trackback/", "/wp-json/", "/sitemap*.xml^", "/robots.txt^"),
    ),
    "files without text": (
        ".apk?",
        ".css?",
        ".exe?",
        ".gif^",
        ".ico^",
        ".jpeg^",
        ".jpg^",
        ".mp3^",
        ".mp4^",
        ".png^",
    ),
}
BLOCKLIST_PATTERNS = tuple(
    pattern for patterns in BLOCKLIST_BY_CATEGORY.values() for pattern in patterns
)
