"""A small table of labelled URLs to train the URL filter on.

The URLs are invented: spam, betting, pill, advert and adult sites on one
side, ordinary sites in several languages on the other.
"""

BLOCKED = """
http://casino-royal.example.com/win/12        https://www.casino-bonus.example.net/en/4
https://win-casino.example.org/slots          http://online-casino.example.com/de/77
http://free-bets.example.org/en/1             https://sport-bets.example.net/live
https://m.bets-win.example.com/fr/20          http://www.best-bets.example.com/odds?x=1
http://cheap-pills.example.org/buy            https://www.diet-pills.example.net/en/31
https://pills-online.example.com/de/9         http://blog.cheap-meds.example.com/order
http://spam-farm.example.net/en/5             https://link-farm.example.org/a/b
https://seo-spam.example.com/fr/14            http://www.spam-links.example.net/list
http://ads-track.example.org/click?id=4       https://track-ads.example.net/px
https://m.ads-server.example.com/en/2         http://click-track.example.com/r/66
http://adult-x.example.com/en/8               https://www.adult-video.example.org/es/3
https://xxx-adult.example.net/pics            http://m.adult-cams.example.com/live
http://fast-loans.example.com/apply           https://free-prize.example.org/win
https://lottery-win.example.net/claim/7       http://poker-win.example.com/table/2
"""

ALLOWED = """
http://news.example.com/en/12                 https://www.museum.example.org/de/4
https://university.example.net/courses        http://library.example.com/fr/77
http://weather.example.org/en/1               https://blog.gardening.example.net/roses
https://m.recipes.example.com/fr/20           http://www.science.example.com/papers?x=1
http://thesaurus.example.org/word             https://www.cityhall.example.net/en/31
https://railway.example.com/de/9              http://blog.travels.example.com/spain
http://theatre.example.net/en/5               https://orchestra.example.org/a/b
https://hospital.example.com/fr/14            http://www.lighthouse.example.net/list
http://mountain.example.org/maps?id=4         https://northern.example.net/es
https://m.brothers.example.com/en/2           http://weatherstation.example.com/r/66
http://station.example.com/en/8               https://www.another.example.org/es/3
https://nation.example.net/history            http://m.father.example.com/stories
http://together.example.com/about             https://earth.example.org/en/600
https://motion.example.net/en/853/            http://thing.example.com/es/25.html
https://blog.thethings.example.net/de/440     http://other.example.org/fr/311?page=2
"""


def rows() -> list[tuple[str, int]]:
    return [(u, 1) for u in BLOCKED.split()] + [(u, 0) for u in ALLOWED.split()]
